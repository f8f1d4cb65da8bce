"""Every batch query against its independent DuckDB statement, on regular and odd tables."""

import pytest

from logloom import jobs
from logloom.oracles import oracle_statements

from .compare import assert_same, duck

BATCH = sorted(n for n in oracle_statements() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_oracle(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    rel = duck(tables).sql(oracle_statements()[name])
    assert_same(getattr(jobs, name)(spark, tables), rel.fetchall(), rel.columns)


@pytest.mark.parametrize("name", ["level_mix_shift", "reject_rate_alerts"])
def test_alerts_match_oracle_where_they_fire(spark, data_root, name):
    """Alert queries fire rarely on small tables, so compare them on the larger ones too."""
    tables = f"{data_root}/sf0.1"
    rel = duck(tables).sql(oracle_statements()[name])
    rows = rel.fetchall()
    assert rows
    assert_same(getattr(jobs, name)(spark, tables), rows, rel.columns)
