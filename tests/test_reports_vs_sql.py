"""Every report that ships a SQL statement must return the same rows as that SQL."""

import pytest

from sootline import runners
from sootline.plans.report_sql import report_sql

from .compare import assert_same_rows, duck_rows

SQL = report_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = getattr(runners, name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, SQL[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
