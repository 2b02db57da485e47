"""Parquet inputs.

Each table is one Parquet dataset named `<name>.parquet` under a root folder. Reading is
lazy: operators select only the columns they use, so Parquet column pruning and filter
pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accounts",
    "close_requests",
    "hold_list",
    "run_events",
    "change_log",
    "customer_accounts",
    "account_map",
    "new_account_list",
    "customer_links",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from `root`."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
