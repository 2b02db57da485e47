"""Streaming summaries equal their batch form, also after a stop and restart from the checkpoint."""

import glob
import os
from datetime import datetime, timedelta

from closeflow.operators.prepare import request_summary
from closeflow.streaming.audit import audit_counts, read_audit_counts, start_audit_counts
from closeflow.streaming.requests import REQUEST_SCHEMA, read_request_summary, start_request_summary
from closeflow.plans.store import LEDGER_SCHEMA
from closeflow.streaming.audit import LOG_SCHEMA
from closeflow.streaming.changes import read_confirmed_changes, start_confirmed_changes
from closeflow.streaming.sinks import current_folders, start_summary


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _requests(spark):
    base = datetime(2024, 1, 1)
    rows = []
    # made-up request lines: a reloaded line, a late line, a null number, mixed spellings
    for day in range(6):
        loaded = base + timedelta(days=day)
        for line in range(4):
            num = ["AC1", "ac1 ", "AC2", None][line]
            typ = [1, None, 2, 9][line]
            rows.append((f"f{day}.csv", line + 2, num, typ, None, loaded - timedelta(days=60 if line == 2 else 0), loaded, "ops"))
    rows.append(rows[0])
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_request_stream_restart_equals_batch(spark, scratch):
    df = _requests(spark)
    landing, ckpt, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "sink"))
    days = sorted({r.loaded_at for r in df.select("loaded_at").collect()})
    half = days[len(days) // 2]
    df.where(df.loaded_at < half).write.parquet(f"{landing}/a")
    start_request_summary(spark, f"{landing}/*", ckpt, sink).awaitTermination()
    df.where(df.loaded_at >= half).write.parquet(f"{landing}/b")
    start_request_summary(spark, f"{landing}/*", ckpt, sink).awaitTermination()
    assert _sorted(read_request_summary(spark, sink)) == _sorted(request_summary(df))


def test_audit_stream_equals_batch(spark, scratch):
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(30):
        logged = base + timedelta(hours=i)
        rows.append((f"run-{i % 3}", i % 7, f"AC{i % 7}", 1, "CLOSE_MAIN" if i % 2 else "SKIP", "ACTIVE", "CLOSED", None, logged, i % 2 == 1, logged - timedelta(days=i % 20), logged))
    rows.append(rows[5])
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    landing, ckpt, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "sink"))
    df.where(df.logged_at < base + timedelta(hours=15)).write.parquet(f"{landing}/a")
    for q in start_audit_counts(spark, f"{landing}/*", ckpt, sink):
        q.awaitTermination()
    df.where(df.logged_at >= base + timedelta(hours=15)).write.parquet(f"{landing}/b")
    for q in start_audit_counts(spark, f"{landing}/*", ckpt, sink):
        q.awaitTermination()
    assert _sorted(read_audit_counts(spark, sink)) == _sorted(audit_counts(df))


def test_late_files_count_in_all_streams(spark, scratch):
    # made-up lines: the second file to land is older than the first by months
    request = lambda day: ("f.csv", day, "AC1", 1, None, datetime(2024, 1, 1), datetime(2024, 1, 1) + timedelta(days=day), "ops")
    change = lambda day: ("run", 1, "AC1", 1, "CLOSE_MAIN", None, "CLOSED", None, None, True, datetime(2024, 1, 1), datetime(2024, 1, 1) + timedelta(days=day))
    both = {"requests": (REQUEST_SCHEMA, request), "log": (LOG_SCHEMA, change)}
    for i, day in enumerate((200, 2)):
        for name, (schema, row) in both.items():
            spark.createDataFrame([row(day), row(day)], schema).write.parquet(f"{scratch}/{name}/{i}")
        queries = [start_request_summary(spark, f"{scratch}/requests/*", f"{scratch}/c1", f"{scratch}/s1"), *start_audit_counts(spark, f"{scratch}/log/*", f"{scratch}/c2", f"{scratch}/s2")]
        for q in queries:
            q.awaitTermination()
    assert read_request_summary(spark, f"{scratch}/s1").first().request_lines == 2
    assert read_audit_counts(spark, f"{scratch}/s2").first().log_rows == 2


def test_changes_count_while_their_run_stands_and_snapshots_replace_batches(spark, scratch):
    # made-up runs: a change arrives before its run ends, the run starts again, then succeeds again
    log, events = f"{scratch}/log", f"{scratch}/events"
    moment = lambda hour: datetime(2024, 1, 1) + timedelta(hours=hour)
    change = lambda run, acct, hour, old=None, new="CLOSED": (run, acct, "A", 1, "CLOSE_MAIN", old, new, None, None, True, moment(hour), moment(hour))
    steps = [
        ([change("r", 1, 1), change("r", 1, 1)], ("r", "STARTED"), {}),
        ([change("s", 1, 2), change("s", 2, 2, "X", None), change("s", 2, 2, None, "X")], ("r", "SUCCESS"), {1: (1, "r")}),
        ([change("r", 3, 0)], ("s", "SUCCESS"), {1: (2, "s"), 2: (2, "s"), 3: (1, "r")}),
        ([change("r", 1, 1)], ("r", "STARTED"), {1: (1, "s"), 2: (2, "s")}),
        ([change("x", 9, 1)], ("r", "SUCCESS"), {1: (2, "s"), 2: (2, "s"), 3: (1, "r")}),
    ]
    for i, (rows, (run, event), want) in enumerate(steps):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{log}/{i}")
        spark.createDataFrame([(run, event, moment(10 + i), "ops", None)], LEDGER_SCHEMA).write.parquet(f"{events}/{i}")
        for q in start_confirmed_changes(spark, f"{log}/*", f"{events}/*", f"{scratch}/c", f"{scratch}/s", snapshot_every=2):
            q.awaitTermination()
        assert {r.acct_id: (r.changes, r.run_id) for r in read_confirmed_changes(spark, f"{scratch}/s").collect()} == want
        assert len(current_folders(spark, f"{scratch}/s/changes")) <= 2


def test_state_lies_in_at_most_one_store_for_each_core(spark, scratch):
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.range(5).write.parquet(f"{scratch}/landing/a")
    counts = spark.readStream.schema("id long").parquet(f"{scratch}/landing/*").groupBy("id").count()
    try:
        spark.conf.set(name, cores + 3)
        start_summary(counts, ["id"], f"{scratch}/c", f"{scratch}/s").awaitTermination()
        assert spark.conf.get(name) == str(cores + 3)
    finally:
        spark.conf.set(name, before)
    assert len(glob.glob(f"{scratch}/c/state/0/[0-9]*")) == cores
