"""Jobs compared with their DuckDB SQL statements over the same tables."""

import pytest

from compare import SQL_DIR, diff, duckdb_rows, spark_rows
from fencewatch.plans import reports, runs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    return getattr(reports, name + "_job", None) or getattr(reports, name, None) or getattr(runs, name)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, sf, name):
    root = f"{data_dir}/{sf}"
    cols, want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), root)
    got = spark_rows(job(name)(spark, root), cols)
    assert got == want, diff(got, want)
