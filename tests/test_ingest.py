"""Request files land once per line, bad lines are quarantined, and the master check never drops rows."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.plans.ingest import ingest_request_files, quarantine_master
from closeflow.plans.store import restart_run, run_state
from closeflow.sources.csv import write_quoted_csv
from tests.families import accounts


def test_ingest_request_files(spark, scratch):
    t = "2024-01-30 10:00:00"
    # made-up request lines: a repeated line, a blank number, a bad type, spellings of one number
    lines = [
        ("a.csv", "2", "AC1", "1", None, t, t, "ops"),
        ("a.csv", "2", "AC1", "1", None, t, t, "ops"),
        ("a.csv", "3", "ac1 ", "1", None, t, t, "ops"),
        ("a.csv", "4", "   ", None, None, t, t, "ops"),
        ("b.csv", "2", "AC2", "9", None, t, t, "ops"),
        ("b.csv", "3", "AC2", None, "CLOSED", t, t, None),
    ]
    cols = "batch_file string, line_no string, acct_number string, acct_type string, status string, requested_at string, loaded_at string, requested_by string"
    src = os.path.join(scratch, "landing")
    write_quoted_csv(spark.createDataFrame(lines, cols), src)
    paths = ingest_request_files(spark, src, os.path.join(scratch, "out"), RunContext(run_id="ingest-1"))
    stage = {(r.acct_number, r.acct_type): r.request_lines for r in spark.read.parquet(paths["stage"]).collect()}
    assert stage == {("AC1", 1): 2, ("AC2", None): 1}
    bad = {(r.batch_file, r.line_no): r.reject_reason for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert bad == {("a.csv", 4): "MISSING_NUMBER", ("b.csv", 2): "BAD_TYPE"}
    first = spark.read.parquet(paths["stage"]).agg(F.min("first_requested_at")).first()[0]
    assert first == datetime(2024, 1, 30, 10, 0)


def test_quarantine_keeps_master(spark, scratch):
    acc = accounts(spark)
    out = quarantine_master(spark, acc, scratch, RunContext(run_id="check-1"))
    assert out.count() == acc.count()
    state, info = run_state(spark, scratch, "check-1")
    assert state == "SUCCESS"
    problems = spark.read.parquet(info["paths"]["problems"])
    assert problems.where(F.col("problem") == "NULL_NUMBER").count() == 1
    restart_run(spark, scratch, RunContext(run_id="check-1"))
    assert run_state(spark, scratch, "check-1")[0] == "STARTED"
