"""Landing reports against their reference SQL, run in DuckDB."""

import pytest

from tables import data_dir
from oracle import duckdb_rows, spark_rows
from snapfold.plans import landing_reports


@pytest.mark.parametrize("name", sorted(landing_reports.ORACLE_SQL))
@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, root):
    path = data_dir(root)
    cols, expected = duckdb_rows(path, landing_reports.ORACLE_SQL[name])
    df = getattr(landing_reports, name)(spark, path)
    assert df.columns == cols
    assert spark_rows(df, cols) == expected
