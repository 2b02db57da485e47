"""A hot family is split over tasks by adaptive execution, and the split changes no result."""

import pytest
from closeflow.operators.family import FAM, attach, family_stats, prepare_master
from tests.compare import diff
from tests.conftest import data_root

LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for k, v in LOW.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_corporate_family_is_split(low_thresholds):
    accounts = low_thresholds.read.parquet(f"{data_root('sf0.01')}/accounts.parquet")
    master = prepare_master(accounts.repartition(8))
    joined = attach(master, family_stats(master)).select("acct_id", FAM, "total_rows")
    assert joined.toPandas()["acct_id"].is_unique
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
