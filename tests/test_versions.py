"""The versioned master: runs that follow each other, runs that race, partial rewrites and restarts."""

from datetime import datetime

import pytest

from closeflow.context import RunContext
from closeflow.operators.audit import run_ledger
from closeflow.operators.close import close_requested
from closeflow.operators.wording import StatusWords, close_coded
from closeflow.plans import versions as V
from closeflow.plans.store import read_ledger
from tests.families import ACCOUNTS_SCHEMA, accounts, requests


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def closing(spark, numbers, ctx):
    return lambda master: close_requested(master, requests(spark, numbers), ctx)


def statuses(spark, base):
    return {r.run_id: r.status for r in run_ledger(read_ledger(spark, base)).collect()}


def test_runs_start_from_what_the_last_one_left(spark, scratch):
    acc = accounts(spark)
    assert rows(V.read_version(spark, V.first_version(spark, scratch, acc))) == rows(acc)
    closed = []
    for run, numbers in enumerate((["G1", "E3"], ["G1", "E4", "E3 "], ["e2", None]), 1):
        ctx = RunContext(f"run-{run}")
        version = V.run_on_newest(spark, scratch, ctx, closing(spark, numbers, ctx))
        assert (version.number, version.started_from) == (run, run - 1)
        closed += [r.acct_id for r in spark.read.parquet(version.audit).collect()]
    assert len(closed) == len(set(closed)) == 8  # no account is closed twice
    master = V.read_version(spark, V.newest(spark, scratch))
    assert master.count() == acc.count() and {r.acct_id for r in master.collect() if r.closed_dt == datetime(2024, 1, 31, 12)} == set(closed)
    assert set(statuses(spark, scratch).values()) == {"SUCCESS"}


def test_the_later_of_two_rivals_is_refused_and_can_start_again(spark, scratch):
    first = V.first_version(spark, scratch, accounts(spark))
    a, b = RunContext("a"), RunContext("b")
    V.publish_changes(spark, scratch, a, first, closing(spark, ["G1", "E4"], a)(V.read_version(spark, first)))
    before = rows(V.read_version(spark, V.newest(spark, scratch)))
    with pytest.raises(V.NewerVersion):
        V.publish_changes(spark, scratch, b, first, closing(spark, ["E4", "E5"], b)(V.read_version(spark, first)))
    assert rows(V.read_version(spark, V.newest(spark, scratch))) == before and statuses(spark, scratch) == {"a": "SUCCESS", "b": "FAILED"}
    again = V.run_on_newest(spark, scratch, b, closing(spark, ["E4", "E5"], b))
    assert spark.read.parquet(again.audit).count() == 1 and statuses(spark, scratch)["b"] == "SUCCESS"


def test_a_rival_that_publishes_while_a_run_writes_is_not_overwritten(spark, scratch):
    V.first_version(spark, scratch, accounts(spark))
    slow, fast = RunContext("slow"), RunContext("fast")
    tries = []

    def plan(master):
        tries.append(1)
        if len(tries) == 1:  # another run publishes after this one has read the master
            V.run_on_newest(spark, scratch, fast, closing(spark, ["G1"], fast))
        return closing(spark, ["E5"], slow)(master)

    version = V.run_on_newest(spark, scratch, slow, plan)
    assert len(tries) == 2 and version.number == 2
    taken = version._replace(run_id="late", started_from=1)
    with pytest.raises(V.NewerVersion):
        V._publish(spark, scratch, taken)
    assert V.newest(spark, scratch).run_id == "slow"


def test_only_the_parts_with_changes_are_written(spark, scratch):
    first = V.first_version(spark, scratch, accounts(spark), parts=8)
    assert len(first.parts) > 3
    ctx = RunContext("one")
    version = V.run_on_newest(spark, scratch, ctx, closing(spark, ["G3"], ctx))
    assert len([p for p, folder in version.parts.items() if folder != first.parts[p]]) == 1
    none = RunContext("none")
    assert V.run_on_newest(spark, scratch, none, closing(spark, ["G3", "unknown"], none)).parts == version.parts


def test_a_published_run_does_nothing_again(spark, scratch):
    V.first_version(spark, scratch, accounts(spark))
    ctx = RunContext("once")
    version = V.run_on_newest(spark, scratch, ctx, closing(spark, ["G1"], ctx))
    assert V.run_on_newest(spark, scratch, ctx, closing(spark, ["G1", "E5"], ctx)) == version
    assert V.first_version(spark, scratch, accounts(spark)) == version


def test_a_failing_run_is_logged_and_changes_nothing(spark, scratch):
    first = V.first_version(spark, scratch, accounts(spark))
    ctx = RunContext("bad")
    with pytest.raises(Exception, match="not true"):
        V.publish_changes(spark, scratch, ctx, first, closing(spark, ["G1"], ctx)(accounts(spark)).selectExpr("*", "assert_true(acct_id < 0)"))
    assert V.newest(spark, scratch) == first and statuses(spark, scratch) == {"bad": "FAILED"}


def test_an_empty_master_has_a_version(spark, scratch):
    version = V.first_version(spark, scratch, accounts(spark, []))
    assert V.read_version(spark, version).schema == ACCOUNTS_SCHEMA or V.read_version(spark, version).count() == 0


def test_wording_never_decides_what_closes(spark):
    words = StatusWords({"ACTIVE": "CLOSED", "OPEN": "SHUT", "1": "2"})
    acc, found = accounts(spark), []
    for active, closed in (("ACTIVE", "CLOSED"), ("open ", "SHUT"), ("1", "2")):
        told = acc.replace({"ACTIVE": active, "active": active, "ACTIVE ": active, "CLOSED": closed}, subset="status")
        got = close_coded(told, requests(spark), words).collect()
        found.append({r.acct_id for r in got if r.closed})
        assert {r.new_status for r in got if r.closed} == {closed}
    assert found[0] == found[1] == found[2] != set()
