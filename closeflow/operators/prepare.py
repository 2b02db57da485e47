"""Data preparation and checks: master validation, request staging, column profiles and masking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from closeflow.functions import digits_like, norm

# ---------------------------------------------------------------- master validation

PROBLEMS = (
    "NULL_NUMBER",
    "NUMBER_NOT_NORMAL",
    "UNKNOWN_TYPE",
    "UNKNOWN_STATUS",
    "STATUS_NOT_NORMAL",
    "CLOSED_WITHOUT_DATE",
    "ACTIVE_WITH_DATE",
    "CLOSED_BEFORE_OPEN",
)


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """One row per master row and rule it breaks, with the offending raw value as text.

    A single narrow pass: the rules become an array of optional structs that is
    filtered and exploded, so clean rows produce nothing.
    """
    num, typ, st = F.col("acct_number"), F.col("acct_type"), F.col("status")
    nst = norm(st)
    known_status = nst.isin("ACTIVE", "CLOSED")
    none = F.lit(None).cast("string")

    def p(cond: Column, name: str, value: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("problem"), value.alias("value")))

    checks = F.array(
        p(num.isNull(), "NULL_NUMBER", none),
        p(num != F.upper(F.trim(num)), "NUMBER_NOT_NORMAL", num),
        p(typ.isNull() | ~typ.isin(1, 2), "UNKNOWN_TYPE", typ.cast("string")),
        p(st.isNull() | ~known_status, "UNKNOWN_STATUS", st),
        p(known_status & (st != nst), "STATUS_NOT_NORMAL", st),
        p((nst == "CLOSED") & F.col("closed_dt").isNull(), "CLOSED_WITHOUT_DATE", none),
        p((nst == "ACTIVE") & F.col("closed_dt").isNotNull(), "ACTIVE_WITH_DATE", none),
        p(F.col("closed_dt") < F.col("open_dt"), "CLOSED_BEFORE_OPEN", none),
    )
    return accounts.select("acct_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("x")).select(
        "acct_id", "x.problem", "x.value"
    )


# ---------------------------------------------------------------- request staging


def request_lines(requests: DataFrame) -> DataFrame:
    """Close-request lines with a reason when bad: null or blank number, or a type other than 1 or 2."""
    blank = F.col("acct_number").isNull() | (F.trim(F.col("acct_number")) == "")
    bad_type = F.col("acct_type").isNotNull() & ~F.col("acct_type").isin(1, 2)
    reason = F.when(blank, "MISSING_NUMBER").when(bad_type, "BAD_TYPE")
    return requests.withColumn("reject_reason", reason)


def ingest_close_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage and quarantine of close-request lines.

    A file line is (batch_file, line_no); repeated loads of a line count once. Returns
    the stage (one row per normal number and type) and the bad lines with their reason.
    Deduplication is a partial aggregation on the line key, then the stage aggregates
    the distinct lines, so a hot number is combined map-side before its shuffle.
    """
    lines = request_lines(requests)
    bad = (
        lines.where(F.col("reject_reason").isNotNull())
        .groupBy("batch_file", "line_no")
        .agg(F.first("acct_number").alias("acct_number"), F.first("acct_type").alias("acct_type"), F.first("reject_reason").alias("reject_reason"))
    )
    good = (
        lines.where(F.col("reject_reason").isNull())
        .groupBy("batch_file", "line_no", norm("acct_number").alias("acct_number"), "acct_type")
        .agg(F.min("requested_at").alias("_req"), F.max("loaded_at").alias("_load"))
    )
    stage = good.groupBy("acct_number", "acct_type").agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.min("_req").alias("first_requested_at"),
        F.max("_load").alias("last_loaded_at"),
    )
    return stage, bad


def request_summary(requests: DataFrame) -> DataFrame:
    """Per normal requested number: distinct lines, typed lines, first request and last load."""
    lines = (
        requests.where(F.col("acct_number").isNotNull())
        .groupBy("batch_file", "line_no")
        .agg(
            F.first(norm("acct_number")).alias("acct_number"),
            F.max(F.col("acct_type").isin(1, 2)).alias("_typed"),
            F.min("requested_at").alias("_req"),
            F.max("loaded_at").alias("_load"),
        )
    )
    return lines.groupBy("acct_number").agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.count_if(F.coalesce(F.col("_typed"), F.lit(False))).alias("typed_lines"),
        F.min("_req").alias("first_requested_at"),
        F.max("_load").alias("last_loaded_at"),
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Numbers named by more than one distinct request line, with files, spellings and load span."""
    lines = (
        requests.where(F.col("acct_number").isNotNull())
        .select("batch_file", "line_no", "acct_number", "loaded_at")
        .distinct()
    )
    return (
        lines.groupBy(norm("acct_number").alias("acct_number"))
        .agg(
            F.count_distinct("batch_file", "line_no").alias("request_lines"),
            F.count_distinct("batch_file").alias("files"),
            F.count_distinct(F.col("acct_number")).alias("spellings"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("request_lines") > 1)
    )


# ---------------------------------------------------------------- column profile


#: Standard error of a distinct count by sketch. A column with this share less of distinct values than rows repeats.
SKETCH_ERROR, CLEARLY_LESS = 0.05, 0.4


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: type, nulls, longest text and uniqueness, measured.

    One scan of a table measures all its columns. Distinct values are estimated by sketches,
    which rule out most columns as unique. Only columns without nulls that have about as many
    values as rows are then searched for a repeated value.
    """
    found = []
    for name, df in tables.items():
        measures = [F.count("*").alias("rows")]
        for i, field in enumerate(df.schema.fields):
            column = F.col(f"`{field.name}`")
            length = F.max(F.char_length(column)) if isinstance(field.dataType, StringType) else F.lit(None).cast("int")
            measures += [F.count_if(column.isNull()).alias(f"nulls{i}"), F.approx_count_distinct(column, SKETCH_ERROR).alias(f"distinct{i}"), length.alias(f"length{i}")]
        measured = df.agg(*measures).first()
        rows = measured["rows"]
        for i, field in enumerate(df.schema.fields):
            nulls = measured[f"nulls{i}"]
            is_unique = nulls == 0 and measured[f"distinct{i}"] >= (1 - CLEARLY_LESS) * rows
            if is_unique and rows:
                is_unique = df.groupBy(F.col(f"`{field.name}`")).agg(F.count("*").alias("_n")).where("_n > 1").isEmpty()
            found.append((name, field.name, i + 1, field.dataType.simpleString(), rows, nulls, nulls > 0, measured[f"length{i}"], is_unique, False))
    schema = "table_name string, column_name string, ordinal int, data_type string, row_count long, null_count long, is_nullable boolean, max_length int, is_unique boolean, is_identity boolean"
    return next(iter(tables.values())).sparkSession.createDataFrame(found, schema)


# ---------------------------------------------------------------- masking


def mask_digits(df: DataFrame, columns: Sequence[str], seed: int, key: Column) -> DataFrame:
    """Replace each listed column with random digits of the same length (in code points).

    Digits are a hash of (seed, `key`, column, position); `key` identifies the row and must
    not be built from the masked values. Null and empty values become ''.
    """
    return df.withColumns({c: digits_like(F.col(c), key, seed, c) for c in columns})
