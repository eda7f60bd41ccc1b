"""Every job with reference SQL returns exactly what DuckDB computes from the same raw tables."""

import pytest

from idweave.plans import jobs
from idweave.plans.reference_sql import reference_sql
from tests.compare import diff, duck

SQL = reference_sql()
# Publishes its tables once for each refresh; tests/test_loads.py compares it over fewer of them.
SQL.pop("bronze_merge_log")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    root = data_dir / request.param
    if not root.exists():
        pytest.skip(f"no {request.param} tables")
    return str(root), duck(str(root))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    problem = diff(getattr(jobs, name)(spark, root), con, SQL[name])
    assert problem is None, problem
