"""Each query with reference SQL returns the rows DuckDB computes from the same tables."""

import pytest

from pitchreview import catalog
from pitchreview.sql import reference_sql

from .compare import assert_same_rows, duck, rows_of, spark_rows
from .conftest import scale_folder

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, sql):
    folder = scale_folder(scale)
    try:
        expected = duck(folder, sql)
    except Exception as err:
        pytest.skip(f"reference SQL cannot run on {scale}: {err}")
    cols, actual = spark_rows(getattr(catalog, name)(spark, folder))
    assert list(expected.columns) == cols
    assert_same_rows(actual, rows_of(expected, cols))
