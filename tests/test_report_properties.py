"""Laws and error bounds of the reports that have no exact SQL statement."""

import math
from collections import defaultdict, deque

import pytest

from tillroll.plans import kpis, reports

from conftest import data_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def fact_rows(spark):
    return reports.enrich_orders_eur(spark, data_dir(ROOT)).collect()


def test_approx_distinct_within_bound(spark, fact_rows):
    exact = defaultdict(set)
    for r in fact_rows:
        exact[r.market]  # every market appears
        if r.customer_id is not None:
            exact[r.market].add(r.customer_id)
    got = {r.market: r.customers_estimate for r in reports.approx_distinct_customers_by_market(spark, data_dir(ROOT)).collect()}
    assert got.keys() == exact.keys()
    for m, ids in exact.items():
        assert abs(got[m] - len(ids)) <= max(0.05 * len(ids), 2)


def test_approx_quantiles_within_rank_bound(spark, fact_rows):
    values = defaultdict(list)
    for r in fact_rows:
        if r.gross_eur is not None:
            values[r.product_category].append(r.gross_eur)
    got = reports.approx_order_value_quantiles_by_category(spark, data_dir(ROOT)).collect()
    assert {r.product_category for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.product_category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in vals[lo - 1:hi]


def test_heavy_hitters(spark, fact_rows):
    counts = defaultdict(int)
    for r in fact_rows:
        if r.customer_id is not None:
            counts[r.customer_id] += 1
    n = sum(counts.values())
    got = {r.customer_id: r.rows_estimate for r in reports.heavy_hitter_customers(spark, data_dir(ROOT)).collect()}
    assert {c for c, k in counts.items() if k >= 0.005 * n} <= set(got)
    for c, est in got.items():
        assert counts[c] >= 0.004 * n
        assert abs(est - counts[c]) <= 0.001 * n


def test_sample_is_repeatable_and_about_one_percent(spark, fact_rows):
    a = sorted(map(tuple, reports.sampled_revenue_by_market(spark, data_dir(ROOT)).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, reports.sampled_revenue_by_market(spark, data_dir(ROOT)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    kept = sum(r[1] for r in a)
    n = len(fact_rows)
    assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.01 * n)


def test_rollup_subtotals_add_up(spark):
    rows = reports.revenue_rollup_market_category(spark, data_dir(ROOT)).collect()
    detail = defaultdict(int)
    for r in rows:
        if r.level == "market_category":
            detail[r.market] += r.order_rows
    markets = {r.market: r.order_rows for r in rows if r.level == "market"}
    assert markets == dict(detail)
    (total,) = [r for r in rows if r.level == "total"]
    assert total.order_rows == sum(markets.values())


def test_market_shares_add_to_100(spark):
    by_month = defaultdict(float)
    for r in reports.market_share_by_month(spark, data_dir(ROOT)).collect():
        if r.share_pct is not None:
            by_month[r.month] += r.share_pct
    assert by_month and all(math.isclose(v, 100.0) for v in by_month.values())


def test_results_do_not_depend_on_partitioning(spark):
    first = sorted(map(tuple, kpis.total_revenue_by_market(spark, data_dir(ROOT)).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        second = sorted(map(tuple, kpis.total_revenue_by_market(spark, data_dir(ROOT)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def bfs_rates(edges):
    """Shortest conversion chains by breadth-first search, for one day."""
    graph = defaultdict(list)
    for a, b, f in edges:
        graph[a].append((b, f))
        graph[b].append((a, 1.0 / f))
    out = {}
    for src in graph:
        seen = {src: (0, 1.0)}
        queue = deque([src])
        while queue:
            cur = queue.popleft()
            hops, rate = seen[cur]
            for nxt, f in graph[cur]:
                if nxt not in seen:
                    seen[nxt] = (hops + 1, rate * f)
                    queue.append(nxt)
        for dst, (hops, rate) in seen.items():
            if dst != src:
                out[(src, dst)] = (hops, rate)
    return out


def test_policy_comparison_lines_up_both_kpis(spark):
    root = data_dir(ROOT)
    written = {r[0]: r[1] for r in kpis.total_revenue_by_market(spark, root).collect()}
    corrected = {r[0]: r[1] for r in kpis.total_revenue_by_market_corrected(spark, root).collect()}
    got = {r.market: r for r in kpis.kpi_policy_comparison(spark, root).collect()}
    assert set(got) == set(written) | set(corrected)
    for m, r in got.items():
        a, c = written.get(m), corrected.get(m)
        assert r.as_written_eur == a and r.corrected_eur == c
        if a is not None and c is not None:
            assert math.isclose(r.difference_eur, c - a, rel_tol=1e-9, abs_tol=1e-6)


def test_difference_causes_add_up_and_match_kpi1(spark):
    root = data_dir(ROOT)
    written = {r[0]: r[1] for r in kpis.total_revenue_by_market(spark, root).collect()}
    corrected = {r[0]: r[1] for r in kpis.total_revenue_by_market_corrected(spark, root).collect()}
    rows = kpis.kpi_difference_causes(spark, root).collect()
    assert {r.market for r in rows} == set(corrected)
    for r in rows:
        parts = r.rows_dropped_eur + r.rows_added_eur + r.discount_sign_eur + r.discount_conversion_eur
        assert math.isclose(r.as_written_eur + parts, r.corrected_eur, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.corrected_eur, corrected[r.market], rel_tol=1e-9, abs_tol=1e-6)
        if written.get(r.market) is not None:
            assert math.isclose(r.as_written_eur, written[r.market], rel_tol=1e-9, abs_tol=1e-6)
