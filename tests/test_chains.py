"""Mapping chains over several waves, with an ambiguous start, a cycle and a dead end."""

from datetime import datetime

from closeflow.operators.migrate import resolve_map_chains


def test_chain_outcomes(spark):
    t = datetime(2024, 1, 1)
    # made-up mapping waves: A->B->C, D->E and D->F, X->Y->X, "n1 " -> N2, N9 -> null
    rows = [
        ("A", "B"), ("B", "C"), ("a ", "b"),
        ("D", "E"), ("D", "F"),
        ("X", "Y"), ("Y", "X"),
        ("n1 ", "N2"),
        ("N9", None), ("N8", ""),
    ]
    m = spark.createDataFrame([(l, n, t, "wave.csv") for l, n in rows], "legacy_acct string, new_acct string, mapped_at timestamp_ntz, source_file string")
    got = {r.legacy_acct: (r.final_acct, r.hops, r.outcome) for r in resolve_map_chains(m).collect()}
    assert got["A"] == ("C", 2, "RESOLVED")
    assert got["B"] == ("C", 1, "RESOLVED")
    assert got["D"] == ("D", 0, "AMBIGUOUS")
    assert got["X"] == ("Y", 1, "CYCLE")
    assert got["Y"] == ("X", 1, "CYCLE")
    assert got["N1"] == ("N2", 1, "RESOLVED")
    assert got["N9"] == ("N9", 0, "RESOLVED")
    assert got["N8"] == ("N8", 0, "RESOLVED")
    assert len(got) == 8
