"""The nine-scenario matrix and the policies on hand-written families."""

from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.operators import classify as C
from closeflow.operators import close as K
from closeflow.operators import profile as PR
from closeflow.operators import reconcile as R
from tests.families import accounts, requests

MATRIX = {
    "G1": ("ELIGIBLE_CLOSE", "CLOSE_MAIN"),
    "G2": ("ELIGIBLE_CLOSE", "CLOSE_MAIN"),
    "G3": ("ELIGIBLE_CLOSE", "CLOSE_SUB_AND_MAIN"),
    "G4": ("DO_NOT_CLOSE", "INVESTIGATE"),
    "G5": ("DO_NOT_CLOSE", "INVESTIGATE"),
    "G6": ("SKIP", "NA"),
    "G7": ("SKIP", "NA"),
    "G8": ("SKIP", "NA"),
    "G9": ("SKIP", "NA"),
    "E1": ("ELIGIBLE_CLOSE", "CLOSE_MAIN"),
    "E2": ("SKIP", "NA"),
    "E3": ("ELIGIBLE_CLOSE", "CLOSE_SUB_AND_MAIN"),
    "E4": ("ELIGIBLE_CLOSE", "CLOSE_SUB_AND_MAIN"),
    "E6": ("ELIGIBLE_CLOSE", "CLOSE_MAIN"),
    "E7": ("SKIP", "NA"),
}


def test_matrix_labels_per_family(spark):
    rows = C.classify_matrix(accounts(spark), requests(spark)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.acct_number, set()).add((r.eligibility, r.action_type))
    assert set(got) == set(MATRIX)  # E5 is not requested; the null request gives nothing
    for fam, labels in MATRIX.items():
        assert got[fam] == {labels}, fam
    # the missing number has one row with no account
    g9 = [r for r in rows if r.acct_number == "G9"]
    assert len(g9) == 1 and g9[0].acct_id is None


def test_repeated_requests_change_nothing(spark):
    acc = accounts(spark)
    once = C.classify_matrix(acc, requests(spark)).collect()
    twice = C.classify_matrix(acc, requests(spark).unionByName(requests(spark))).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_reason_codes(spark):
    rows = C.classify_reasons(accounts(spark), requests(spark)).collect()
    reason = {r.acct_number: r.eligibility_reason for r in rows}
    assert reason["G1"] == "MAIN_ACTIVE_NO_SUB"
    assert reason["E1"] == "MAIN_ACTIVE_SUB_CLOSED"  # two closed subs still count as closed subs
    assert reason["G3"] == "MAIN_ACTIVE_SUB_ACTIVE"
    assert reason["G4"] == "MAIN_CLOSED_SUB_ACTIVE"
    assert reason["G5"] == "NO_MAIN_SUB_ACTIVE"
    assert reason["G9"] == "NOT_FOUND_IN_SYSTEM"
    assert reason["E5"] == "NOT_IN_STAGE"
    assert reason["G6"] == "MAIN_CLOSED_SUB_CLOSED"
    assert reason["E2"] == "NO_ACCOUNTS_FOUND"


def test_set_based_gate_fails_on_active_unknown_type(spark):
    acc, req = accounts(spark), requests(spark)
    run = K.close_set_based(acc, req, RunContext(), preview=False)
    rows = run.audit.collect()
    assert all(r.fail_reason == K.GATE_FAIL for r in rows)  # E6 keeps an active type-3 row
    assert not any(r.change_flag for r in rows)
    assert run.changes.count() == 0


def test_set_based_passes_without_blocker(spark):
    acc = accounts(spark)
    req = requests(spark, ["G1", "G3", "G4", "E3"])
    audit = K.close_set_based(acc, req, RunContext(), preview=False).audit
    flagged = {r.acct_id for r in audit.where("change_flag").collect()}
    active_due = {r.acct_id for r in audit.collect() if r.action_type.startswith("CLOSE") and r.prev_status.strip().upper() == "ACTIVE"}
    assert flagged == active_due and flagged
    assert audit.where(F.col("fail_reason").isNotNull()).count() == 0


def test_closing_keeps_rows_and_is_idempotent(spark):
    acc = accounts(spark)
    req = requests(spark, ["G1", "G3", "E3"])
    ctx = RunContext()
    run = K.close_set_based(acc, req, ctx, preview=False)
    after = R.apply_changes(acc, run.changes.drop("family", "acct_type"))
    assert after.count() == acc.count()
    again = R.apply_changes(after, K.close_set_based(after, req, ctx).changes.drop("family", "acct_type"))
    assert sorted(map(tuple, after.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_one_family_equals_family_alone(spark):
    acc = accounts(spark)
    ctx = RunContext()
    batch = K.close_set_based(acc, requests(spark, ["G3", "E3", "G4"]), ctx, only="g3").audit
    alone = K.close_set_based(acc, requests(spark, ["G3"]), ctx).audit
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)
    unrequested = K.close_set_based(acc, requests(spark, ["G4"]), ctx, only="G3", also="G4").audit
    assert {r.acct_number for r in unrequested.collect()} == {"G4"}


def test_policies_per_family(spark):
    acc = accounts(spark)
    req = requests(spark, ["G1", "G2", "G3", "G4", "G5", "E2", "E3"])
    rows = {r.acct_number: r for r in R.policy_comparison(acc, req).collect()}
    # matrix: two active mains are left alone; closed main with active sub is held
    assert rows["E2"].closed_matrix == 0 and rows["G4"].closed_matrix == 0
    assert rows["G3"].closed_matrix == 2 and rows["E3"].closed_matrix == 3
    # set-based closes both active mains of E2; duplicate guard holds it back
    assert rows["E2"].closed_set_based == 2 and rows["E2"].closed_dup_guard == 0
    # cascade closes the sub under a closed main and the lone sub
    assert rows["G4"].closed_cascade == 1 and rows["G5"].closed_cascade == 1
    # single-row families only
    assert rows["G1"].closed_single_row == 1 and rows["G3"].closed_single_row == 0
    # strict groups: an open sub under an active main is a group error
    assert rows["G3"].closed_strict_groups == 0 and rows["G2"].closed_strict_groups == 1
    # strict batch: any blocking row rejects the whole batch
    assert all(r.closed_strict_batch == 0 for r in rows.values())


def test_null_numbers_never_form_a_family(spark):
    prof = PR.family_profile(accounts(spark)).collect()
    assert all(r.acct_number is not None for r in prof)
    assert PR.orphan_subs(accounts(spark)).where(F.col("acct_number").isNull()).count() == 0


def test_partitioning_does_not_change_results(spark):
    acc, req = accounts(spark), requests(spark)
    ctx = RunContext()
    one = K.close_cascade(acc.coalesce(1), req.coalesce(1), None, ctx).audit
    many = K.close_cascade(acc.repartition(7), req.repartition(5), None, ctx).audit
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    a = C.classify_quarantine(acc.repartition(3), requests(spark, ["G3", "E3"], [2, 1]))
    b = C.classify_quarantine(acc, requests(spark, ["G3", "E3"], [2, 1]).repartition(4))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_policy_comparison_equals_runs(spark):
    acc = accounts(spark)
    for req in (requests(spark), requests(spark, ["G1", "G2", "G3", "G4", "G5", "E2", "E3", "E4", "E8"], [1, 2, 2, None, 2, 1, 1, 2, None])):
        fast = sorted(map(tuple, R.policy_comparison(acc, req).collect()))
        runs = sorted(map(tuple, R.policy_comparison_from_runs(acc, req).collect()))
        assert fast == runs


def test_scope_narrowing_and_rule_filter(spark):
    acc, req = accounts(spark), requests(spark)
    scoped = {r.acct_number for r in PR.scope_accounts(acc, req, only="g3", also="E5").collect()}
    assert scoped == {"G3"}  # E5 is not requested, so 'also' adds nothing
    typed = PR.find_duplicates(acc, rule="typed").collect()
    assert {r.rule for r in typed} == {"typed"}
    assert {r.acct_number for r in typed} == {"G3", "E1", "E2", "E3"}
    active_only = K.close_matrix(acc, req, RunContext(), active_only=True).audit
    assert "status_details" not in active_only.columns


def test_input_guards_cases(spark):
    from closeflow.operators.audit import input_guards

    acc = accounts(spark)
    assert [r.eligibility_reason for r in input_guards(acc, requests(spark, [None])).collect()] == ["Stage empty"]
    assert [r.eligibility_reason for r in input_guards(acc.limit(0), requests(spark, ["G1"])).collect()] == ["TABLE_B_EMPTY"]
    assert [r.eligibility_reason for r in input_guards(acc, requests(spark, ["ZZ"])).collect()] == ["No match"]
    skipped = input_guards(acc, requests(spark, ["G4", "G6"])).collect()
    assert {r.acct_number for r in skipped} == {"G4", "G6"} and {r.fail_reason for r in skipped} == {"Not eligible"}
    assert input_guards(acc, requests(spark, ["G1", "G4"])).count() == 0
