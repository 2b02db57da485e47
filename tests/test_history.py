"""Reports over the audit of earlier runs, on planted cases. All rows are made up for the tests."""

from datetime import datetime, timedelta

from closeflow.operators import history as H
from tests.families import accounts, requests

LOG = (
    "run_id string, acct_id long, acct_number string, acct_type int, action_type string, prev_status string, new_status string, "
    "prev_closed_dt timestamp_ntz, new_closed_dt timestamp_ntz, change_flag boolean, change_ts timestamp_ntz, logged_at timestamp_ntz"
)
EVENTS = "run_id string, event string, event_ts timestamp_ntz, run_by string, comments string"


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def change(run, acct, when, new="CLOSED", prev="ACTIVE", number="G1", closed=None, flag=True):
    return (run, acct, number, 1, "CLOSE_MAIN", prev, new, None, closed, flag, day(when), day(when))


def master(spark, *rows):
    return accounts(spark, [(i, number, 1, status, day(-900), closed, None, None, None, None) for i, number, status, closed in rows])


def events(spark, **runs):
    made = [(run, e, day(start + i), "ops", None) for run, (start, end) in runs.items() for i, e in enumerate(["STARTED", end] if end else ["STARTED"])]
    return spark.createDataFrame(made, EVENTS)


def test_all_kinds_of_drift_are_found(spark):
    acc = master(spark, (1, "G1", "ACTIVE", None), (2, "G1", "frozen", None), (3, "G1", "closed ", day(5)), (4, "G1", "CLOSED", day(4)), (5, "G1", "ACTIVE", None), (6, "G1", "ACTIVE", None))
    log = [change("ok", i, 3, closed=day(4)) for i in (1, 2, 3, 4, 7)] + [change("bad", 5, 9), change("ok", 6, 3, flag=False), change("ok", 1, 3, closed=day(4))]
    got = H.audit_drift(acc, spark.createDataFrame(log, LOG), events(spark, ok=(1, "SUCCESS"), bad=(2, "FAILED")))
    assert {r.acct_id: r.drift for r in got.collect()} == {1: "NOT_CLOSED", 2: "STATUS", 3: "DATE", 7: "MISSING"}


def test_undo_keeps_accounts_that_changed_again(spark):
    acc = master(spark, *[(i, "G1", "CLOSED", day(5)) for i in range(1, 6)])
    log = [change("old", 5, 1), change("mid", 1, 20), change("mid", 2, 20, prev="frozen"), change("mid", 5, 20), change("mid2", 2, 25, prev="CLOSED"), change("new", 3, 50)]
    log += [change("mid", 4, 20), change("new", 4, 50, new="ACTIVE", prev="CLOSED"), change("mid", 9, 20), change("mid", 1, 20)]
    runs = events(spark, old=(1, "SUCCESS"), mid=(15, "SUCCESS"), mid2=(24, "SUCCESS"), new=(49, "SUCCESS"))
    got = H.undone_closes(acc, spark.createDataFrame(log, LOG), runs, "2024-01-10", "2024-02-10")
    assert {r.acct_id: (r.undone_changes, r.result, r.restored_status) for r in got.collect()} == {
        1: (1, "RESTORED", "ACTIVE"), 2: (2, "RESTORED", "frozen"), 4: (1, "KEPT", None), 5: (1, "RESTORED", "ACTIVE")
    }


def test_a_close_before_its_request_counts_as_unrequested(spark):
    asked = requests(spark, ["g1 ", "G1", "G2", None])  # loaded on 30 January 2024
    log = [change("ok", 1, 5), change("ok", 2, 40), change("ok", 3, 41), change("ok", 2, 40), change("ok", 4, 40, number="G3"), change("ok", 5, 40, number=None), change("no", 6, 40, number="G2")]
    got = H.requests_vs_closes(asked, spark.createDataFrame(log, LOG), events(spark, ok=(1, "SUCCESS"), no=(1, None)))
    assert {r.acct_number: (r.request_lines, r.requested_closes, r.unrequested_closes, r.outcome) for r in got.collect()} == {
        "G1": (2, 2, 1, "DONE"), "G2": (1, 0, 0, "PENDING"), "G3": (0, 0, 1, "NOT_REQUESTED")
    }
