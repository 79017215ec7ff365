"""Customer forecasts: the quality they must reach, and that later orders have no say."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import customers

from conftest import data_dir


@pytest.fixture(scope="module")
def fact(spark):
    fact = customers.identified(customers.dated_fact(spark, data_dir("sf0.01")))
    category = customers.normalize_category("product_category")
    return fact.select("customer_id", "order_date", "gross_eur", category.alias("category")).checkpoint()


def test_spend_forecast_beats_the_mean(spark, fact):
    rows = customers.customer_spend_forecast(spark, data_dir("sf0.01")).collect()
    assert len(rows) == fact.where("order_date <= '2030-10-02'").select("customer_id").distinct().count() > 1000
    mean = sum(r.actual_eur for r in rows) / len(rows)
    error = sum((r.predicted_eur - r.actual_eur) ** 2 for r in rows)
    assert error <= 0.8 * sum((mean - r.actual_eur) ** 2 for r in rows)
    spent = fact.where("order_date BETWEEN '2030-10-03' AND '2030-12-31'").agg(F.sum("gross_eur")).first()[0]
    newcomers = fact.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.sum("gross_eur").alias("all")).where("first > '2030-10-02'").agg(F.sum("all")).first()[0]
    assert sum(r.actual_eur for r in rows) == pytest.approx(float(spent - newcomers))


def test_later_orders_change_no_forecast(fact):
    after = F.col("order_date") > "2030-10-02"
    changed = fact.where(~after | (F.col("customer_id") > "C5")).withColumn("gross_eur", F.when(after, F.col("gross_eur") * 7).otherwise(F.col("gross_eur")))
    before, now = ({r.customer_id: r.predicted_eur for r in customers.forecast_spend(f, "2030-10-02").collect()} for f in (fact, changed))
    assert before == now


def test_spend_goes_on_where_there_is_nothing_to_learn_from(spark):
    rows = [("a", "2030-01-01", 10), ("a", "2030-01-10", 20), ("b", "2030-01-10", None), ("a", "2030-01-11", 500)]
    made = spark.createDataFrame(rows, "customer_id string, day string, eur int").selectExpr("customer_id", "date(day) AS order_date", "CAST(eur AS DECIMAL(18, 6)) AS gross_eur")
    got = {r.customer_id: tuple(r)[1:] for r in customers.forecast_spend(made, "2030-01-10").collect()}
    assert got == {"a": (2, 500.0, 270.0), "b": (1, 0.0, 0.0)}
    assert customers.forecast_spend(made.limit(0), "2030-01-10").count() == 0


def test_recommendations_keep_up_with_the_most_bought(spark, fact):
    rows = customers.category_recommendations(spark, data_dir("sf0.01")).collect()
    known = fact.where("category IS NOT NULL AND category != 'not defined'")
    owned, later = {}, {}
    for r in known.collect():
        (owned if str(r.order_date) <= "2030-10-02" else later).setdefault(r.customer_id, set()).add(r.category)
    buyers = {}
    for has in owned.values():
        for c in has:
            buyers[c] = buyers.get(c, 0) + 1
    popular = sorted(buyers, key=lambda c: (-buyers[c], c))
    got = {}
    for r in sorted(rows):
        got.setdefault(r.customer_id, []).append(r.category)
        assert r.bought_later == (r.category in later.get(r.customer_id, ()))
        assert r.position == len(got[r.customer_id])
    assert got.keys() == owned.keys()
    assert all(len(set(got[c])) == 3 and not owned[c] & set(got[c]) for c in got)
    plain = sum(c in later.get(who, ()) for who, has in owned.items() for c in [c for c in popular if c not in has][:3])
    assert sum(r.bought_later for r in rows) >= 0.8 * plain > 0


def test_recommendations_follow_what_goes_together(spark):
    # Made-up purchases: tents go with stoves, pans with pots, and everybody has soap.
    rows = [(f"t{i}", c) for i in range(30) for c in ("tent", "stove", "soap")] + [(f"p{i}", c) for i in range(60) for c in ("pan", "pot", "soap")]
    rows += [("new", "tent"), ("new", "tent"), ("all", "tent"), *[("all", c) for c in ("stove", "soap", "pan", "pot")]]
    got = customers.recommend_categories(spark.createDataFrame(rows, "customer_id string, category string"), most=2).collect()
    assert [r.category for r in sorted(got) if r.customer_id == "new"] == ["soap", "stove"]
    assert not [r for r in got if r.customer_id == "all"]
    assert [r.category for r in sorted(got) if r.customer_id == "p1"] == ["tent", "stove"]


def test_candidates_are_scored_where_their_set_is(spark, monkeypatch):
    # Made-up purchases. Only the sets may be shuffled, not each set with every category.
    monkeypatch.setattr(customers, "CANDIDATES_PER_TASK", 2)
    sets = spark.createDataFrame([(1, ["pan", "soap"]), (2, ["tent"])], "id long, owned array<string>")
    pairs = [(a, b, 5 * (a != b), 1.0) for a in ("pan", "soap", "tent") for b in ("pan", "soap", "tent", "pot")]
    best = customers.best_candidates(sets, spark.createDataFrame(pairs, "has string, category string, both long, weight double"), 2)
    assert {r.id: [b.category for b in r.best] for r in best.collect()} == {1: ["pot", "tent"], 2: ["pan", "pot"]}
    plan = best._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1


def test_more_orders_are_profiled_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "ORDERS_PER_TASK", 100)
    made = spark.range(1000).selectExpr("concat('c', id % 300) AS customer_id", "date'2030-01-01' AS order_date", "CAST(1 AS DECIMAL(18, 6)) AS gross_eur")
    profile = customers.spend_profile(customers.by_customer(made, 1000), F.lit("2030-01-10").cast("date"), 90)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(customer_id" in plan and ", 11)" in plan
    assert profile.count() == 300
