"""Publishing: writes happen in run folders, the ledger is written last, reruns are no-ops,
previews write nothing, and stale reviewed families are skipped."""

import os

from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.operators import close as K
from closeflow.operators import reconcile as R
from closeflow.operators.audit import run_ledger
from closeflow.plans.publish import apply_close_run, publish_close_run
from closeflow.plans.store import current_table, read_ledger
from tests.families import accounts, requests


def test_publish_pass_writes_master_then_success(spark, scratch):
    acc, req = accounts(spark), requests(spark, ["G1", "G3", "E3", "G9"])
    ctx = RunContext(run_id="pass-1")
    out = {r.dataset: r for r in publish_close_run(spark, acc, req, scratch, ctx).collect()}
    assert set(out) == {"audit", "reconciliation", "accounts"}
    assert all(r.ledger_status == "SUCCESS" and "pass-1" in r.path for r in out.values())
    master = spark.read.parquet(out["accounts"].path)
    assert master.count() == acc.count()
    closed = {r.acct_id for r in master.where(F.col("closed_dt") == F.lit("2024-01-31 12:00:00").cast("timestamp_ntz")).collect()}
    assert closed == {r.acct_id for r in K.close_set_based(acc, req, ctx).changes.collect()}
    ledger = run_ledger(read_ledger(spark, scratch)).where(F.col("run_id") == "pass-1").first()
    assert ledger.status == "SUCCESS"
    assert out["accounts"].path in current_table(spark, scratch, "accounts", acc).inputFiles()[0]
    # publishing the same run again writes nothing new and returns the same rows
    files_before = sum(len(f) for _, _, f in os.walk(scratch))
    again = {r.dataset: (r.path, r.row_count) for r in publish_close_run(spark, acc, req, scratch, ctx).collect()}
    assert again == {k: (v.path, v.row_count) for k, v in out.items()}
    assert sum(len(f) for _, _, f in os.walk(scratch)) == files_before


def test_publish_failed_gate_writes_no_master(spark, scratch):
    acc, req = accounts(spark), requests(spark, ["G1", "E6"])
    out = {r.dataset: r for r in publish_close_run(spark, acc, req, scratch, RunContext(run_id="fail-1")).collect()}
    assert set(out) == {"audit", "reconciliation"}
    assert {r.ledger_status for r in out.values()} == {"FAILED"}
    recon = spark.read.parquet(out["reconciliation"].path)
    assert recon.agg(F.sum("actual_total_updated")).first()[0] == 0
    assert current_table(spark, scratch, "accounts", acc) is acc


def test_preview_writes_nothing(spark, scratch):
    acc, req = accounts(spark), requests(spark)
    run = K.close_matrix(acc, req, RunContext(run_id="prev-1"))
    assert apply_close_run(spark, acc, run, scratch, RunContext(run_id="prev-1"), preview=True) == {}
    assert os.listdir(scratch) == []


def test_apply_run_and_rerun(spark, scratch):
    acc, req = accounts(spark), requests(spark)
    ctx = RunContext(run_id="apply-1")
    run = K.close_matrix(acc, req, ctx)
    paths = apply_close_run(spark, acc, run, scratch, ctx, preview=False)
    master = spark.read.parquet(paths["accounts"])
    assert master.count() == acc.count()
    assert apply_close_run(spark, acc, run, scratch, ctx, preview=False) == paths


def test_reviewed_changes_skip_stale_families(spark):
    acc = accounts(spark)
    reviewed = spark.createDataFrame(
        [(101, "G1", "ACTIVE"), (104, "G3", "active"), (105, "G3", "CLOSED")],
        "acct_id long, family string, prev_status string",
    )
    # G3's second row no longer holds its reviewed status, so G3 stays as it is
    after = {r.acct_id: r.status for r in R.apply_reviewed(acc, reviewed).collect()}
    before = {r.acct_id: r.status for r in acc.collect()}
    assert after[101] == "CLOSED"
    assert after[104] == before[104] and after[105] == before[105]
    twice = {r.acct_id: r.status for r in R.apply_reviewed(R.apply_reviewed(acc, reviewed), reviewed).collect()}
    assert twice == after


def test_cascade_apply_writes_pending_stage_first(spark, scratch):
    from closeflow.operators import classify as C

    acc, req = accounts(spark), requests(spark)
    holds = spark.createDataFrame([("G3", "SUB", None, "ops")], "acct_number string, fail_on string, reason string, added_by string")
    ctx = RunContext(run_id="cascade-1")
    run = K.close_cascade(acc, req, holds, ctx)
    stage = C.classify_cascade(acc, req).select("acct_number", "action_code", "process_status")
    paths = apply_close_run(spark, acc, run, scratch, ctx, preview=False, stage=stage)
    assert {r.process_status for r in spark.read.parquet(paths["stage"]).collect()} == {"PENDING"}
    master = {r.acct_id: r.status for r in spark.read.parquet(paths["accounts"]).collect()}
    before = {r.acct_id: r.status for r in acc.collect()}
    g3 = [r.acct_id for r in acc.collect() if r.acct_number == "G3"]
    assert all(master[i] == before[i] for i in g3)  # the held family is left wholly unchanged
    assert master[102] == "CLOSED"  # G2's active main closes


def _legacy(spark):
    from datetime import datetime

    t = datetime(2020, 1, 1)
    # made-up legacy accounts, mapping waves and a new-number list
    ca = spark.createDataFrame(
        [
            ("LG1", "MAIN", "Ann", "1 Rd", t, None, "Open"),
            ("LG1", "SUB", "Ann", "1 Rd", t, None, "Open"),
            ("lg2 ", "Main", "Bo", "2 Rd", t, t, "Closed"),
            ("LG3", "MAIN", "Cy", "3 Rd", t, None, "OPEN"),
        ],
        "account_number string, account_type string, customer_name string, address string, open_date timestamp_ntz, close_date timestamp_ntz, status string",
    )
    am = spark.createDataFrame(
        [("LG1", "NW1", t, "m.csv"), ("LG2", "NW2", t, "m.csv"), ("LG9", "NW9", t, "m.csv"), ("LG3", None, t, "m.csv")],
        "legacy_acct string, new_acct string, mapped_at timestamp_ntz, source_file string",
    )
    nl = spark.createDataFrame([("NW5", t, "n.csv"), (" ", t, "n.csv")], "new_acct string, loaded_at timestamp_ntz, source_file string")
    return ca, am, nl


def test_migration_preview_and_commit(spark, scratch):
    from closeflow.plans.publish import publish_migration

    ca, am, nl = _legacy(spark)
    preview = publish_migration(spark, ca, am, nl, scratch, RunContext(run_id="mig-1"))
    assert "audit" in preview and os.listdir(scratch) == []
    paths = publish_migration(spark, ca, am, nl, scratch, RunContext(run_id="mig-1"), commit=True)
    table = spark.read.parquet(paths["customer_accounts"]).collect()
    assert len(table) == ca.count() + preview["inserts"].count()
    lg1 = [r for r in table if r.account_number == "LG1"]
    assert all(r.status == "CLOSED" for r in lg1)
    assert sorted(r.account_number for r in table if r.account_number.startswith("NW")) == ["NW1", "NW1"]
    assert [r.status for r in table if r.account_number == "LG3"] == ["OPEN"]  # no usable mapping: untouched


def test_close_and_open_writes_together(spark, scratch):
    from closeflow.plans.publish import publish_close_and_open

    ca, am, nl = _legacy(spark)
    paths = publish_close_and_open(spark, ca, am, nl, scratch, RunContext(run_id="co-1"))
    table = {r.account_number: r for r in spark.read.parquet(paths["customer_accounts"]).collect()}
    assert table["LG3"].status == "CLOSED"  # a null new number still marks its legacy number
    assert table["NW1"].status == "OPEN" and table["NW2"].status == "OPEN" and table["NW5"].status == "OPEN"
    assert "NW9" not in table  # its legacy number is unknown
    assert spark.read.parquet(paths["audit"]).count() == 7


def test_link_update_gate(spark, scratch):
    from datetime import datetime

    from closeflow.plans.publish import publish_link_update

    t = datetime(2024, 1, 1)
    acc = accounts(spark)
    ok_links = spark.createDataFrame([("G1", "OLD", t), ("CU1", "X", t)], "customer_number string, acct string, updated_at timestamp_ntz")
    applied, changes = publish_link_update(spark, ok_links, acc, scratch, RunContext(run_id="lu-0"))
    assert applied is False and changes.count() == 1 and os.listdir(scratch) == []
    applied, _ = publish_link_update(spark, ok_links, acc, scratch, RunContext(run_id="lu-1"), preview=False)
    assert applied
    bad_links = spark.createDataFrame([("G1", "OLD", t), ("G1", "G1", t)], "customer_number string, acct string, updated_at timestamp_ntz")
    applied, _ = publish_link_update(spark, bad_links, acc, scratch, RunContext(run_id="lu-2"), preview=False)
    assert not applied  # the repeated customer number inflates the expected count


def test_restarted_run_equals_uninterrupted_run(spark, scratch):
    from closeflow.plans.store import append_event, restart_run, run_state

    acc, req = accounts(spark), requests(spark)
    stopped = os.path.join(scratch, "stopped")
    clean = os.path.join(scratch, "clean")
    ctx = RunContext(run_id="r-7")
    run = K.close_sub_first(acc, ctx, preview=False)
    # a first attempt that stopped after STARTED, leaving a partial audit behind
    append_event(spark, stopped, ctx, "STARTED", {"mode": "apply"})
    run.audit.limit(3).write.parquet(os.path.join(stopped, "runs", "run_id=r-7", "attempt=partial", "audit"))
    assert run_state(spark, stopped, "r-7")[0] == "STARTED"
    restart_run(spark, stopped, ctx)
    restarted = apply_close_run(spark, acc, run, stopped, ctx, preview=False)
    once = apply_close_run(spark, acc, run, clean, ctx, preview=False)
    a = sorted(map(tuple, spark.read.parquet(restarted["accounts"]).collect()), key=str)
    b = sorted(map(tuple, spark.read.parquet(once["accounts"]).collect()), key=str)
    assert a == b
    assert run_state(spark, stopped, "r-7")[0] == "SUCCESS"
    assert "attempt=partial" not in restarted["audit"]


def test_strict_groups_apply_stamps_closed_rows(spark, scratch):
    acc, req = accounts(spark), requests(spark, ["G1", "G2", "G3"])
    ctx = RunContext(run_id="sg-1", user="closer")
    run = K.close_strict_groups(acc, req, ctx)
    paths = apply_close_run(spark, acc, run, scratch, ctx, preview=False)
    master = {r.acct_id: r for r in spark.read.parquet(paths["accounts"]).collect()}
    closed = {r.acct_id for r in run.audit.where(F.col("action_taken") == "Closed").collect()}
    assert closed == {101, 102}  # G3 has an open sub under an active main: group error
    for i in closed:
        assert master[i].status == "CLOSED" and master[i].modify_user == "closer"
        assert str(master[i].modify_dt) == "2024-01-31 12:00:00"
    assert master[104].modify_user is None


def test_failed_duplicate_guard_writes_no_master(spark, scratch):
    acc, req = accounts(spark), requests(spark, ["G1", "E6"])
    ctx = RunContext(run_id="guard-1")
    paths = apply_close_run(spark, acc, K.close_dup_guard(acc, req, ctx, preview=False), scratch, ctx, preview=False)
    assert set(paths) == {"audit"}
    assert run_ledger(read_ledger(spark, scratch)).first().status == "FAILED"


def test_faults_keep_the_master_as_it_is(spark, scratch):
    acc, req = accounts(spark), requests(spark)
    ctx = RunContext(run_id="fault-1")
    run = K.close_matrix(acc, req, ctx)
    assert set(apply_close_run(spark, acc, run, scratch, ctx, preview=False, faults=acc.limit(1))) == {"audit"}
    assert current_table(spark, scratch, "accounts", acc) is acc


def test_no_requests_leave_a_sentinel_and_no_master(spark, scratch):
    acc = accounts(spark)
    out = publish_close_run(spark, acc, requests(spark, []), scratch, RunContext(run_id="none-1")).collect()
    assert [r.dataset for r in out] == ["audit"]
    assert [r.eligibility_reason for r in spark.read.parquet(out[0].path).collect()] == ["Stage empty"]


def test_second_run_keeps_the_closes_of_the_first_when_given_the_base_table(spark, scratch):
    acc = accounts(spark)
    for run, number in (("first", "G1"), ("second", "G3")):
        publish_close_run(spark, acc, requests(spark, [number]), scratch, RunContext(run_id=run))
    left = current_table(spark, scratch, "accounts", acc).where(F.col("acct_number").isin("G1", "G3") & F.upper(F.trim("status")).eqNullSafe("ACTIVE"))
    assert left.count() == 0


def test_second_run_starts_from_the_first(spark, scratch):
    acc = accounts(spark)
    for run, number in (("first", "G1"), ("second", "G3")):
        ctx = RunContext(run_id=run)
        publish_close_run(spark, current_table(spark, scratch, "accounts", acc), requests(spark, [number]), scratch, ctx)
    left = current_table(spark, scratch, "accounts", acc).where(F.col("acct_number").isin("G1", "G3") & F.upper(F.trim("status")).eqNullSafe("ACTIVE"))
    assert left.count() == 0
