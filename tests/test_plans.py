"""Plan shape: family rules run as aggregates joined back, with no Python and no window."""

from closeflow.context import RunContext
from closeflow.operators import close as K
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_set_based_close_has_no_window_and_no_python(spark):
    root = data_root("sf0.001")
    acc = spark.read.parquet(f"{root}/accounts.parquet")
    req = spark.read.parquet(f"{root}/close_requests.parquet")
    plan = _plan(K.close_set_based(acc, req, RunContext()).audit)
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    root = data_root("sf0.001")
    acc = spark.read.parquet(f"{root}/accounts.parquet")
    req = spark.read.parquet(f"{root}/close_requests.parquet")
    plan = _plan(K.close_cascade(acc, req, None, RunContext()).audit)
    # the requests scan reads the number only
    assert "ReadSchema: struct<acct_number:string>" in plan
