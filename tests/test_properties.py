"""Random small masters (made up for the test) against a direct Python reading of the rules."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from closeflow.context import RunContext
from closeflow.operators import classify as C
from closeflow.operators import close as K
from tests.families import ACCOUNTS_SCHEMA, REQUESTS_SCHEMA

NUMBERS = ["AC1", "ac1 ", "AC2", "AC3", " AC3", None]
TYPES = [1, 2, 3, None]
STATUSES = ["ACTIVE", "active ", "CLOSED", "FROZEN", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(NUMBERS), st.sampled_from(TYPES), st.sampled_from(STATUSES)), min_size=0, max_size=12
)
requests_strategy = st.lists(st.sampled_from(NUMBERS + ["AC9"]), min_size=0, max_size=6)


def _norm(v):
    return None if v is None else v.rstrip(" ").upper()


def _frames(spark, rows, requested):
    t = datetime(2020, 1, 1)
    acc = spark.createDataFrame(
        [(i + 1, n, ty, s, t, None, None, None, None, None) for i, (n, ty, s) in enumerate(rows)], ACCOUNTS_SCHEMA
    )
    req = spark.createDataFrame(
        [("f.csv", i + 2, n, None, None, t, t, None) for i, n in enumerate(requested)], REQUESTS_SCHEMA
    )
    return acc, req


def _families(rows, requested):
    wanted = {_norm(n) for n in requested if n is not None}
    fams = {}
    for i, (n, ty, s) in enumerate(rows):
        if n is not None and _norm(n) in wanted:
            fams.setdefault(_norm(n), []).append((i + 1, ty, _norm(s)))
    return wanted, fams


@settings(max_examples=12, deadline=None)
@given(rows_strategy, requests_strategy)
def test_matrix_matches_rules(spark, rows, requested):
    acc, req = _frames(spark, rows, requested)
    wanted, fams = _families(rows, requested)
    expected = set()
    for fam, members in fams.items():
        am = sum(1 for _, ty, s in members if ty == 1 and s == "ACTIVE")
        as_ = sum(1 for _, ty, s in members if ty == 2 and s == "ACTIVE")
        if am == 1:
            label = ("ELIGIBLE_CLOSE", "CLOSE_SUB_AND_MAIN" if as_ > 0 else "CLOSE_MAIN")
        elif am == 0 and as_ > 0:
            label = ("DO_NOT_CLOSE", "INVESTIGATE")
        else:
            label = ("SKIP", "NA")
        expected |= {(fam, i) + label for i, _, _ in members}
    expected |= {(n, None, "SKIP", "NA") for n in wanted - set(fams)}
    got = {(r.acct_number, r.acct_id, r.eligibility, r.action_type) for r in C.classify_matrix(acc, req).collect()}
    assert got == expected


@settings(max_examples=12, deadline=None)
@given(rows_strategy, requests_strategy)
def test_set_based_gate_matches_rules(spark, rows, requested):
    acc, req = _frames(spark, rows, requested)
    _, fams = _families(rows, requested)
    due, blocked = set(), False
    for members in fams.values():
        if any(ty == 1 and s == "ACTIVE" for _, ty, s in members):
            for i, ty, s in members:
                if s == "ACTIVE" and ty in (1, 2):
                    due.add(i)
                elif s == "ACTIVE":
                    blocked = True
    run = K.close_set_based(acc, req, RunContext(), preview=False)
    flagged = {r.acct_id for r in run.audit.collect() if r.change_flag}
    assert flagged == (set() if blocked else due)
    assert {r.acct_id for r in run.changes.collect()} == flagged


LEGACY = ["L1", "l1 ", "L2", "L3", "L4", "N1", "N2"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(LEGACY), st.sampled_from(LEGACY + [None, ""])), min_size=1, max_size=10))
def test_chains_match_walk(spark, edges):
    from closeflow.operators.migrate import resolve_map_chains

    t = datetime(2024, 1, 1)
    m = spark.createDataFrame(
        [(a, b, t, "w.csv") for a, b in edges], "legacy_acct string, new_acct string, mapped_at timestamp_ntz, source_file string"
    )
    targets = {}
    for a, b in edges:
        targets.setdefault(_norm(a), set())
        if b is not None and _norm(b) != "":
            targets[_norm(a)].add(_norm(b))
    expected = {}
    for start in targets:
        cur, hops, seen = start, 0, {start}
        while True:
            out = targets.get(cur, set())
            if len(out) == 0:
                outcome = "RESOLVED"
                break
            if len(out) >= 2:
                outcome = "AMBIGUOUS"
                break
            (nxt,) = out
            if nxt in seen:
                outcome = "CYCLE"
                break
            cur, hops = nxt, hops + 1
            seen.add(nxt)
        expected[start] = (cur, hops, outcome)
    got = {r.legacy_acct: (r.final_acct, r.hops, r.outcome) for r in resolve_map_chains(m).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(rows_strategy, requests_strategy)
def test_row_status_matches_rules(spark, rows, requested):
    acc, req = _frames(spark, rows, requested)
    _, fams = _families(rows, requested)
    expected = set()
    for members in fams.values():
        has_main = any(ty == 1 for _, ty, _ in members)
        open_sub = any(ty == 2 and s == "ACTIVE" for _, ty, s in members)
        closed_main = any(ty == 1 and s == "CLOSED" for _, ty, s in members)
        for i, ty, s in members:
            if ty == 2 and not has_main:
                status = "ORPHAN_SUB_NO_MAIN"
            elif ty == 2 and s == "ACTIVE" and closed_main:
                status = "SUB_ACTIVE_MAIN_CLOSED"
            elif ty == 1 and open_sub:
                status = "MAIN_CANNOT_CLOSE_SUB_OPEN"
            elif s == "ACTIVE":
                status = "CAN_CLOSE"
            elif s == "CLOSED":
                status = "ALREADY_CLOSED"
            else:
                status = "ERROR_UNKNOWN"
            expected.add((i, has_main, open_sub, status))
    got = {(r.acct_id, r.has_main, r.has_open_sub, r.close_status) for r in C.classify_row_status(acc, req).collect()}
    assert got == expected


EVENTS = ["STARTED", "SUCCESS", "FAILED"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(EVENTS), st.integers(0, 3), st.sampled_from(["a", "b", None])), min_size=1, max_size=12))
def test_ledger_matches_rules(spark, events):
    from closeflow.operators.audit import run_ledger

    base = datetime(2024, 1, 1)
    rows = [(r, e, base.replace(second=s), "ops", c) for r, e, s, c in events]
    df = spark.createDataFrame(rows, "run_id string, event string, event_ts timestamp_ntz, run_by string, comments string")
    rank = {"STARTED": 0, "FAILED": 1, "SUCCESS": 2}
    expected = {}
    for run in {r for r, *_ in rows}:
        evs = set(x for x in rows if x[0] == run)
        best_ts, best_rank = max((ts, rank[e]) for _, e, ts, _, _ in evs)
        chosen = [x for x in evs if x[2] == best_ts and rank[x[1]] == best_rank]
        status = chosen[0][1]
        comments = sorted(c for *_, c in chosen if c is not None)
        starts = {ts for _, e, ts, _, _ in evs if e == "STARTED"}
        expected[run] = (
            status,
            min(starts) if starts else None,
            best_ts if status in ("SUCCESS", "FAILED") else None,
            comments[0] if comments else None,
            len(starts) > 1,
        )
    got = {r.run_id: (r.status, r.started_at, r.completed_dt, r.comments, r.restarted) for r in run_ledger(df).collect()}
    assert got == expected


LINK_NUMBERS = ["AC1", "ac1 ", "AC2", "CU1", "cu1", None]


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.lists(st.tuples(st.sampled_from(["AC1", "ac1 ", "AC2", "CU1"]), st.sampled_from(LINK_NUMBERS)), min_size=0, max_size=8))
def test_guarded_update_matches_pairs(spark, rows, links):
    from closeflow.operators.update import update_counts

    acc, _ = _frames(spark, rows, [])
    t = datetime(2024, 1, 1)
    ldf = spark.createDataFrame([(c, a, t) for c, a in links], "customer_number string, acct string, updated_at timestamp_ntz")
    source = {_norm(n) for n, _, _ in rows if n is not None}

    def differs(a, b):
        if (a is None) != (b is None):
            return True
        return a is not None and _norm(a) != _norm(b)

    staged = [(_norm(c), _norm(c) if _norm(c) in source else a) for c, a in links]
    expected = sum(1 for c, a in links for k, s in staged if k == _norm(c) and differs(a, s))
    actual = sum(1 for (c, a), (_, s) in zip(links, staged) if differs(a, s))
    got = update_counts(ldf, acc).first()
    assert (got.expected_count, got.actual_count, got.applied) == (expected, actual, expected == actual)


@settings(max_examples=10, deadline=None)
@given(rows_strategy, requests_strategy, st.lists(st.tuples(st.sampled_from(NUMBERS + ["AC9"]), st.sampled_from(["SUB", "MAIN", "main ", "BOTH", None])), max_size=4))
def test_cascade_with_holds_matches_rules(spark, rows, requested, holds):
    acc, req = _frames(spark, rows, requested)
    wanted, fams = _families(rows, requested)
    t = datetime(2024, 1, 1)
    hdf = spark.createDataFrame([(n, f, None, t, "ops") for n, f in holds], "acct_number string, fail_on string, reason string, added_at timestamp_ntz, added_by string")
    held = {}
    for n, f in holds:
        if n is not None and _norm(f) in ("SUB", "MAIN"):
            held.setdefault(_norm(n), set()).add(_norm(f))
    expected = {}
    for n in wanted:
        members = fams.get(n, [])
        am = sum(1 for _, ty, s in members if ty == 1 and s == "ACTIVE")
        as_ = sum(1 for _, ty, s in members if ty == 2 and s == "ACTIVE")
        act = sum(1 for _, _, s in members if s == "ACTIVE")
        code = (
            "NOT_FOUND" if not members else "ALREADY_CLOSED" if act == 0 else
            "CLOSE_SUB_THEN_MAIN" if as_ > 0 else "CLOSE_MAIN_ONLY" if am > 0 else "UNKNOWN"
        )
        h = held.get(n, set())
        sub_fires = "SUB" in h and code == "CLOSE_SUB_THEN_MAIN"
        main_fires = "MAIN" in h and code in ("CLOSE_SUB_THEN_MAIN", "CLOSE_MAIN_ONLY")
        closing = code in ("CLOSE_SUB_THEN_MAIN", "CLOSE_MAIN_ONLY")
        result = "FAIL" if (sub_fires or main_fires) else "SUCCESS" if closing else code
        closed_after = 0
        if result == "SUCCESS":
            closed_after = sum(1 for _, ty, s in members if s == "CLOSED" or (s == "ACTIVE" and ty in (1, 2)))
        expected[n] = (code, result, "SUB" if sub_fires else "MAIN" if main_fires else None, closed_after)
    got = {
        r.acct_number: (r.action_code, r.result, r.fail_point, r.actual_total_cnt)
        for r in K.close_cascade(acc, req, hdf, RunContext()).audit.collect()
    }
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.lists(st.tuples(st.sampled_from(NUMBERS + ["AC9"]), st.sampled_from([1, 2, 9, None])), max_size=6), st.booleans())
def test_quarantine_matches_rules(spark, rows, typed, block):
    acc, _ = _frames(spark, rows, [])
    t = datetime(2020, 1, 1)
    req = spark.createDataFrame([("f.csv", i + 2, n, ty, None, t, t, None) for i, (n, ty) in enumerate(typed)], REQUESTS_SCHEMA)
    pairs = {(_norm(n), ty) for n, ty in typed if n is not None and ty is not None}
    groups = {}
    for i, (n, ty, s) in enumerate(rows):
        if n is not None and ty is not None:
            groups.setdefault((_norm(n), ty), []).append((i + 1, _norm(s)))
    staged = {}
    for (fam, ty), members in groups.items():
        for i, s in members:
            if len(members) > 1:
                staged[i] = (fam, ty, s, "DUPLICATE")
            elif (fam, ty) in pairs:
                code = "CLOSE_SUB" if ty == 2 and s == "ACTIVE" else "CLOSE_MAIN" if ty == 1 and s == "ACTIVE" else "NO_ACTION"
                staged[i] = (fam, ty, s, code)
    blocked = {fam for fam, ty, s, code in staged.values() if block and code == "DUPLICATE" and ty == 2 and s == "ACTIVE"}
    expected = {}
    for i, (fam, ty, s, code) in staged.items():
        if code in ("CLOSE_SUB", "CLOSE_MAIN"):
            result = "FAIL" if fam in blocked else "SUCCESS"
        else:
            result = "DUPLICATE" if code == "DUPLICATE" else "SKIPPED"
        expected[i] = (code, result)
    run = K.close_quarantine(acc, req, RunContext(), dup_subs_block_main=block)
    got = {r.acct_id: (r.action_code, r.result) for r in run.audit.collect()}
    assert got == expected
    assert {r.acct_id for r in run.changes.collect()} == {i for i, (_, res) in expected.items() if res == "SUCCESS"}


@settings(max_examples=10, deadline=None)
@given(rows_strategy, requests_strategy, st.booleans())
def test_strict_groups_match_rules(spark, rows, requested, override):
    acc, req = _frames(spark, rows, requested)
    wanted, fams = _families(rows, requested)
    expected = []
    for n in wanted:
        members = fams.get(n, [])
        if not members:
            expected.append((n, None, "Skipped - no rows for this account number"))
            continue
        mains = sorted((i, s) for i, ty, s in members if ty == 1)
        main_status = mains[0][1] if mains else None
        open_subs = sum(1 for _, ty, s in members if ty == 2 and s == "ACTIVE")
        subs = sum(1 for _, ty, _ in members if ty == 2)
        error = None
        if not override:
            if main_status == "CLOSED" and open_subs > 0:
                error = "Main closed but sub accounts still open"
            elif main_status == "ACTIVE" and open_subs > 0:
                error = "Cannot close main until all sub accounts are closed"
            elif not mains and open_subs > 0:
                error = "Open sub accounts exist but no main account found"
            elif not mains and subs > 0:
                error = "Sub accounts exist but no main account found"
        if error:
            expected += [(n, i, error) for i, _, _ in members]
            continue
        closed = [(n, i, "Closed") for i, ty, s in members if ty in (1, 2) and s == "ACTIVE"]
        expected += closed
        if not any(ty == 1 and s == "ACTIVE" for _, ty, s in members) and any(ty == 1 and s == "CLOSED" for _, ty, s in members):
            expected.append((n, None, "No action - already closed"))
    got = [(r.acct_number, r.acct_id, r.action_taken) for r in K.close_strict_groups(acc, req, RunContext(), override=override).audit.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@settings(max_examples=10, deadline=None)
@given(rows_strategy, requests_strategy, st.booleans())
def test_dup_guard_matches_rules(spark, rows, requested, override):
    acc, req = _frames(spark, rows, requested)
    _, fams = _families(rows, requested)
    due, blocked = set(), False
    for members in fams.values():
        am = sum(1 for _, ty, s in members if ty == 1 and s == "ACTIVE")
        as_ = sum(1 for _, ty, s in members if ty == 2 and s == "ACTIVE")
        eligible = am > 0 and (override or not (am > 1 or as_ > 1))
        if eligible:
            for i, ty, s in members:
                if s == "ACTIVE" and ty in (1, 2):
                    due.add(i)
                elif s == "ACTIVE":
                    blocked = True
    run = K.close_dup_guard(acc, req, RunContext(), override=override, preview=False)
    assert {r.acct_id for r in run.audit.collect() if r.change_flag} == (set() if blocked else due)


ACCTS = ["LG1", "lg1 ", "LG2", "NW1", "NW2", "nw3", ""]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(ACCTS), st.booleans()), max_size=6),
    st.lists(st.tuples(st.sampled_from(ACCTS), st.sampled_from(ACCTS + [None])), min_size=1, max_size=6),
    st.lists(st.sampled_from(ACCTS), max_size=3),
)
def test_mapping_classes_match_rules(spark, legacy, mapping, listed):
    from closeflow.operators.migrate import classify_mappings

    t = datetime(2024, 1, 1)
    ca = spark.createDataFrame(
        [(n, "MAIN", "X", None, t, None if open_ else t, None) for n, open_ in legacy],
        "account_number string, account_type string, customer_name string, address string, open_date timestamp_ntz, close_date timestamp_ntz, status string",
    )
    am = spark.createDataFrame([(a, b, t, "m") for a, b in mapping], "legacy_acct string, new_acct string, mapped_at timestamp_ntz, source_file string")
    nl = spark.createDataFrame([(n, t, "n") for n in listed], "new_acct string, loaded_at timestamp_ntz, source_file string")
    known = {_norm(n) for n, _ in legacy}
    lst = {_norm(n) for n in listed if _norm(n) != ""}
    pairs = {(_norm(a), _norm(b)) for a, b in mapping if b is not None and _norm(b) != ""}
    direct = {}
    for lg, nw in pairs:
        direct[(lg, nw)] = (
            "LEGACY_NOT_FOUND" if lg not in known else "ALREADY_IN_CSV" if nw in lst else "ALREADY_IN_SYSTEM" if nw in known else None
        )
    expected = {}
    for (lg, nw), d in direct.items():
        if d is None:
            sibling = {v for (l2, _), v in direct.items() if l2 == lg}
            d = "ALREADY_IN_CSV" if "ALREADY_IN_CSV" in sibling else "ALREADY_IN_SYSTEM" if "ALREADY_IN_SYSTEM" in sibling else "NEEDS_CREATION"
        expected[(lg, nw)] = d
    got = {(r.legacy_acct, r.new_acct): r.mapping_class for r in classify_mappings(ca, am, nl).collect()}
    assert got == expected


def test_account_history_keeps_successful_runs_in_order(spark):
    from closeflow.operators.audit import account_history

    t = datetime(2024, 1, 1)
    # made-up ledger: r1 succeeded, r2 failed, r3 succeeded later
    events = spark.createDataFrame(
        [("r1", "STARTED", t, "ops", None), ("r1", "SUCCESS", t.replace(minute=5), "ops", None),
         ("r2", "STARTED", t, "ops", None), ("r2", "FAILED", t.replace(minute=6), "ops", None),
         ("r3", "STARTED", t.replace(hour=2), "ops", None), ("r3", "SUCCESS", t.replace(hour=3), "ops", None)],
        "run_id string, event string, event_ts timestamp_ntz, run_by string, comments string",
    )
    log_schema = "run_id string, acct_id long, acct_number string, acct_type int, action_type string, prev_status string, new_status string, prev_closed_dt timestamp_ntz, new_closed_dt timestamp_ntz, change_flag boolean, change_ts timestamp_ntz, logged_at timestamp_ntz"
    row = ("r1", 7, "AC7", 1, "CLOSE_MAIN", "ACTIVE", "CLOSED", None, t, True, t.replace(minute=1), t.replace(minute=2))
    log = spark.createDataFrame(
        [
            row,
            row,  # an exact repeat counts once
            ("r2", 7, "AC7", 1, "CLOSE_MAIN", "CLOSED", "ACTIVE", t, None, True, t.replace(minute=3), t.replace(minute=4)),
            ("r3", 7, "AC7", 1, "REOPEN", "CLOSED", "ACTIVE", t, None, True, t.replace(hour=2, minute=30), t.replace(hour=2, minute=31)),
            ("r3", 8, "AC8", 1, "SKIP", "ACTIVE", "ACTIVE", None, None, False, t.replace(hour=2), t.replace(hour=2)),
        ],
        log_schema,
    )
    got = [(r.acct_id, r.seq, r.run_id, r.new_status) for r in account_history(log, events).orderBy("acct_id", "seq").collect()]
    assert got == [(7, 1, "r1", "CLOSED"), (7, 2, "r3", "ACTIVE")]
