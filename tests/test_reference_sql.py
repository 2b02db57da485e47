"""Every job that has reference SQL returns exactly the rows of that SQL, run in DuckDB
over the same Parquet tables (a small scale, and the copy with nulls and repeated keys)."""

import pytest

from closeflow.operators import reference_names, reference_sql
from closeflow.plans import jobs
from tests.compare import diff
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    problem = diff(getattr(jobs, name)(spark, root), root, reference_sql(name))
    assert problem is None, problem
