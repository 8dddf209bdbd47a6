"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from almanac.plans import ingest, messages, mirror, reference_sql, reference_sql_names, reports, series, snapshots, streams, versions
from duck import assert_same, tables_dir

JOBS = {}
for module in (series, reports, snapshots, mirror, messages, versions, streams, ingest):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_sql_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
