"""Every batch job equals its DuckDB statement on the test tables.

The ``odd`` tables carry nulls, replayed rows and repeated keys; ``sf0.001``
is a plain small scale.
"""

from __future__ import annotations

import pytest

from eventlens.plans.catalog import BATCH_JOBS
from tests.helpers import SQL_DIR, assert_same, check_sql, duck_rows, spark_rows, table_views

CHECKED = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_check_names_a_job():
    assert set(CHECKED) <= set(BATCH_JOBS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_sql(spark, data_root, folder, name):
    data_dir = data_root / folder
    got = spark_rows(BATCH_JOBS[name](spark, str(data_dir)))
    expected = duck_rows(check_sql(name), views=table_views(data_dir))
    assert_same(got, expected)
