"""Migration audit JSON equals the legacy rows it is built from (parsed as objects)."""

import json
from datetime import datetime

import pytest

from closeflow.context import RunContext
from closeflow.plans import jobs, versions
from closeflow.plans.migrations import migrate_in_waves
from tests.conftest import data_root

RUN_TS = datetime(2024, 1, 31, 12, 0)


def _ts(v):
    if v is None:
        return None
    base = v.strftime("%Y-%m-%dT%H:%M:%S")
    return base if v.microsecond == 0 else f"{base}.{v.microsecond:06d}"


def _state(number, typ, name, addr, opened, closed, status):
    d = {
        "AccountNumber": number,
        "AccountType": typ,
        "CustomerName": name,
        "Address": addr,
        "OpenDate": _ts(opened),
        "CloseDate": _ts(closed),
        "Status": status,
    }
    return {k: v for k, v in d.items() if v is not None}


def test_migration_audit_json(spark):
    root = data_root("odd")
    audit = jobs.migrate_accounts_job(spark, root).collect()
    closes = jobs.migration_to_close(spark, root).collect()
    inserts = jobs.migration_to_insert(spark, root).collect()

    def key(d):
        return json.dumps(d, sort_keys=True)

    want_close = sorted(
        key({"before": _state(*r), "after": _state(*r[:5], RUN_TS, "CLOSED"), "legacy": r.account_number, "new": r.account_number})
        for r in closes
    )
    got_close = sorted(
        key({"before": json.loads(a.before_state), "after": json.loads(a.after_state), "legacy": a.legacy_account, "new": a.new_account})
        for a in audit
        if a.action_type == "CLOSE_LEGACY"
    )
    assert got_close == want_close
    want_ins = sorted(key({"after": _state(*r), "new": r.account_number}) for r in inserts)
    got_ins = sorted(
        key({"after": json.loads(a.after_state), "new": a.new_account})
        for a in audit
        if a.action_type == "INSERT_NEW"
    )
    assert got_ins == want_ins
    assert all(a.before_state is None and a.legacy_account is None for a in audit if a.action_type == "INSERT_NEW")
    assert {a.audit_at for a in audit} <= {RUN_TS}


def test_waves_move_accounts_on_and_go_on_after_a_stop(spark, scratch):
    account = "account_number string, account_type string, customer_name string, address string, open_date timestamp_ntz, close_date timestamp_ntz, status string"
    old = datetime(2020, 1, 1)
    table = spark.createDataFrame([("L1 ", "MAIN", "a", None, old, None, "Open"), ("l1", "SUB", "a", None, old, None, None), (None, None, None, None, old, None, "Open")], account)
    pairs = [("L1", "N1", datetime(2024, 5, 1)), ("L9", "N9", datetime(2024, 5, 1)), ("n1", "N2", datetime(2025, 5, 1)), ("L1", "N3", datetime(2025, 5, 1))]
    maps = spark.createDataFrame(pairs, "legacy_acct string, new_acct string, mapped_at timestamp_ntz")
    listed = spark.createDataFrame([], "new_acct string")
    ends, ctx = ["2025-01-01"], RunContext("m")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):  # the second wave ends at no valid time, so only the first is published
        migrate_in_waves(spark, scratch, table, maps, listed, [*ends, "never"], ctx)
    assert versions.newest(spark, scratch).run_id == "m-wave-1"
    got = {tuple(r) for r in migrate_in_waves(spark, scratch, table, maps, listed, ends, ctx).collect()}
    assert got == {
        (1, "L1", "N1", "NEEDS_CREATION", 2, 2),
        (1, "L9", "N9", "LEGACY_NOT_FOUND", 0, 0),
        (2, "N1", "N2", "NEEDS_CREATION", 2, 2),
        (2, "L1", "N3", "NEEDS_CREATION", 0, 0),
    }
    after = versions.read_version(spark, versions.newest(spark, scratch)).collect()
    assert sorted((r.account_number or "", r.close_date is None) for r in after) == [("", True), ("L1 ", False), ("N1", False), ("N1", False), ("N2", True), ("N2", True), ("l1", False)]
