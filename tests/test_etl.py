"""The end-to-end KPI run and the report grids, on the invented fixture."""

import glob
import math
import os
import tempfile

import pytest

from tillroll.plans import etl

import fixture


@pytest.fixture(scope="module")
def root(spark):
    return fixture.write_tables(spark)


def kpi_rows(df):
    return sorted(((r.kpi, r.label, r.value) for r in df.collect()), key=lambda t: (t[0], str(t[1])))


def test_grid_layout(spark, root):
    rows = {(r.tab, r.row): list(r.cells) for r in etl.kpi_report_grid(spark, root).collect()}
    assert rows[("cc", 0)] == ["Local_Currency", "Total_Revenue_Euro"]
    assert rows[("cc", 1)] == ["", ""]
    assert [rows[("cc", i)][0] for i in (2, 3, 4)] == ["DE", "HU", "Uk"]
    assert math.isclose(float(rows[("cc", 2)][1]), 162.0)
    assert rows[("bb", 0)] == ["product_category", "category_revenue", "revenue_share"]
    assert rows[("bb", 1)][0] == "Chairs" and rows[("bb", 5)] == ["Lamps", "", ""]
    assert rows[("aa", 0)] == ["crr"] and math.isclose(float(rows[("aa", 1)][0]), 40.5 / 470)
    assert len(rows) == 5 + 6 + 2


@pytest.mark.parametrize("policy", ["as_written", "corrected"])
def test_rerun_and_resume_give_the_same_results(spark, root, policy):
    out = tempfile.mkdtemp(prefix="tillroll-etl-")
    first = kpi_rows(etl.run_kpi_etl(spark, root, policy=policy, out_dir=out))
    again = kpi_rows(etl.run_kpi_etl(spark, root, policy=policy, out_dir=out))
    resumed = kpi_rows(etl.run_kpi_etl(spark, root, policy=policy, out_dir=out))
    assert first == again == resumed
    kinds = {k for k, _, _ in first}
    assert kinds == {"total_revenue", "category_revenue", "revenue_share", "crr"}
    published = etl.published_attempt(spark, out)
    # Runs take turns in two folders, however many there are.
    assert sorted(os.listdir(out)) == ["a", "b", "published"]
    csvs = glob.glob(os.path.join(published, "revenue_share", "*.csv"))
    assert len(csvs) == 1
    lines = open(csvs[0]).read().splitlines()
    assert lines[0] == "product_category,category_revenue,revenue_share,position"
    assert [line.split(",")[-1] for line in lines[1:]] == [str(i) for i in range(1, len(lines))]


def test_a_run_stopped_while_staging_resumes_with_its_own_input(spark, root, monkeypatch):
    out = tempfile.mkdtemp(prefix="tillroll-etl-")
    first = kpi_rows(etl.run_kpi_etl(spark, root, out_dir=out))
    published = etl.published_attempt(spark, out)

    changed = tempfile.mkdtemp(prefix="tillroll-etl-")
    for path in glob.glob(f"{root}/*.parquet"):
        table = spark.read.parquet(path)
        if "revenue_before_discount" in table.columns:
            table = table.union(table)
        table.write.parquet(os.path.join(changed, os.path.basename(path)))

    write, count = etl.write_table, []

    def stops(df, path, *args):
        count.append(path)
        if len(count) == 5:
            raise RuntimeError("stopped for the test")
        write(df, path, *args)

    monkeypatch.setattr(etl, "write_table", stops)
    with pytest.raises(RuntimeError):
        etl.run_kpi_etl(spark, changed, out_dir=out)
    monkeypatch.setattr(etl, "write_table", write)
    assert etl.published_attempt(spark, out) == published
    resumed = kpi_rows(etl.run_kpi_etl(spark, changed, out_dir=out))
    assert resumed == kpi_rows(etl.run_kpi_etl(spark, changed, out_dir=tempfile.mkdtemp(prefix="tillroll-etl-"))) != first


def test_a_run_stopped_after_staging_goes_on_from_the_staged_tables(spark, root, monkeypatch):
    out = tempfile.mkdtemp(prefix="tillroll-etl-")

    def stops(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(etl, "_kpis", stops)
    with pytest.raises(RuntimeError):
        etl.run_kpi_etl(spark, root, out_dir=out)
    assert etl.published_attempt(spark, out) is None
    monkeypatch.undo()
    monkeypatch.setattr(etl, "tables_from_raw", stops)
    got = kpi_rows(etl.run_kpi_etl(spark, root, out_dir=out))
    monkeypatch.undo()
    assert got == kpi_rows(etl.run_kpi_etl(spark, root, out_dir=tempfile.mkdtemp(prefix="tillroll-etl-")))
