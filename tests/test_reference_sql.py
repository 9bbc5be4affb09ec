"""Every job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from frames import data_dir, diff, duck, duck_rows, spark_rows
from tickwise.plans import bar_tables, history, performance, refresh, reports, scan
from tickwise.plans.reference import load_all

SQL = load_all()
JOBS = {
    name: getattr(mod, f"{name}_job")
    for name in SQL
    for mod in (scan, reports, history, performance, refresh, bar_tables,)
    if hasattr(mod, f"{name}_job")
}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip(f"no table folder {root}")
    con = duck(root)
    got = spark_rows(JOBS[name](spark, root))
    want = duck_rows(con, SQL[name])
    assert got == want, diff(got, want)
