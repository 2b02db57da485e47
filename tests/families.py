"""Small hand-written account families covering every cell of the eligibility matrix.

All names, numbers and dates are made up for the tests. `M` is a main (type 1), `S` a
sub (type 2); `+` is active and `-` closed. Spellings are deliberately untidy: lower case,
trailing blanks and a null number, as in real extracts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNTS_SCHEMA = StructType(
    [
        StructField("acct_id", LongType(), False),
        StructField("acct_number", StringType()),
        StructField("acct_type", IntegerType()),
        StructField("status", StringType()),
        StructField("open_dt", TimestampNTZType(), False),
        StructField("closed_dt", TimestampNTZType()),
        StructField("customer_name", StringType()),
        StructField("address", StringType()),
        StructField("modify_dt", TimestampNTZType()),
        StructField("modify_user", StringType()),
    ]
)
REQUESTS_SCHEMA = StructType(
    [
        StructField("batch_file", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("acct_number", StringType()),
        StructField("acct_type", IntegerType()),
        StructField("status", StringType()),
        StructField("requested_at", TimestampNTZType(), False),
        StructField("loaded_at", TimestampNTZType(), False),
        StructField("requested_by", StringType()),
    ]
)

OPEN = datetime(2020, 1, 1)
CLOSED_AT = datetime(2021, 6, 1)

# family number -> rows of (type, status); numbers are spelled in the master as given
FAMILIES = {
    "G1": [(1, "ACTIVE")],
    "G2": [(1, "ACTIVE"), (2, "CLOSED")],
    "G3": [(1, "active"), (2, "ACTIVE "), (2, "CLOSED")],
    "G4": [(1, "CLOSED"), (2, "ACTIVE")],
    "G5": [(2, "ACTIVE")],
    "G6": [(1, "CLOSED"), (2, "CLOSED")],
    "G7": [(1, "CLOSED")],
    "G8": [(3, "ACTIVE")],
    "E1": [(1, "ACTIVE"), (2, "CLOSED"), (2, "CLOSED")],
    "E2": [(1, "ACTIVE"), (1, "ACTIVE")],
    "E3": [(1, "ACTIVE"), (2, "ACTIVE"), (2, "ACTIVE")],
    "E4": [(1, "ACTIVE"), (2, "ACTIVE")],
    "E5": [(1, "ACTIVE")],
    "E6": [(1, "ACTIVE"), (3, "ACTIVE")],
    "E7": [(1, None)],
    "E8": [(1, None), (2, "ACTIVE")],
}
# spelled differently in the master than in the requests
MASTER_SPELLING = {"G2": "g2", "E1": "E1  "}
REQUESTED = ["G1", "G2 ", "g3", "G4", "G5", "G6", "G7", "G8", "G9", "E1", "E2", "E3", "E4", "E4", "E6", "E7", None]


def accounts_rows() -> list[tuple]:
    rows, i = [], 100
    for fam, members in FAMILIES.items():
        for typ, status in members:
            i += 1
            closed = CLOSED_AT if status is not None and status.strip().upper() == "CLOSED" else None
            rows.append((i, MASTER_SPELLING.get(fam, fam), typ, status, OPEN, closed, f"Holder {fam}", "1 Test St", None, None))
    rows.append((999, None, 1, "ACTIVE", OPEN, None, "No number", None, None, None))
    return rows


def accounts(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else accounts_rows(), ACCOUNTS_SCHEMA)


def requests(spark: SparkSession, numbers: list[str | None] | None = None, types: list[int | None] | None = None) -> DataFrame:
    numbers = REQUESTED if numbers is None else numbers
    types = types or [None] * len(numbers)
    t = datetime(2024, 1, 30)
    rows = [("req-1.csv", i + 2, n, typ, None, t, t, "ops") for i, (n, typ) in enumerate(zip(numbers, types))]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)
