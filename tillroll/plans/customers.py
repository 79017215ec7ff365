"""Forecasts for single customers: what they will spend, and which categories they will buy next.

Both jobs learn from order rows up to a cutoff day and are compared with what
happened in the 90 days after it. Guests and rows without a customer are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import normalize_category
from tillroll.operators.aggregates import with_scalars
from tillroll.operators.joins import join_dimension
from tillroll.plans.inputs import Inputs
from tillroll.plans.reports import GUEST_CUSTOMER, dated_fact
from tillroll.session import shared_root, work_path
from tillroll.sinks.stage import write_and_reload

CUTOFF = "2030-10-02"
HORIZON_DAYS = 90
# Spans before a day over which spend and orders are summed; the last one holds everything.
SPANS = (30, 90, 180, 365, 100_000)
FEATURES = [f"{what}_{span}" for span in SPANS for what in ("spend", "rows")]
ORDERS_PER_TASK = 250_000
# How many buyers of the average category a candidate's overall popularity weighs as much as.
PRIOR_BUYERS = 20
# Pairs of a set and a category that one task scores.
CANDIDATES_PER_TASK = 500_000


def identified(fact: DataFrame) -> DataFrame:
    """Rows of known customers; the guest id stands for many people."""
    return fact.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER))


# ---------------------------------------------------------------- spend


def _spent(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("gross_eur"))), F.lit(0)).cast("double")


def spend_profile(fact: DataFrame, as_of: Column, horizon_days: int) -> DataFrame:
    """What each customer had spent and ordered by the day ``as_of``, and spent in the ``horizon_days`` after it.

    One row per customer with an order by then: ``order_rows``, ``FEATURES`` (euro and
    order rows a day over each of ``SPANS``) and ``next_eur``.
    """
    ago = F.datediff(as_of, "order_date")
    sums = [F.sum((ago >= 0).cast("int")).alias("order_rows"), _spent((ago < 0) & (ago >= -horizon_days)).alias("next_eur")]
    for span in SPANS:
        recent = (ago >= 0) & (ago < span)
        sums += [(_spent(recent) / span).alias(f"spend_{span}"), (F.sum(recent.cast("int")) / span).alias(f"rows_{span}")]
    return fact.groupBy("customer_id").agg(*sums).where("order_rows > 0")


def by_customer(fact: DataFrame, rows: int) -> DataFrame:
    """Orders brought together by customer, in as many tasks as ``rows`` orders need.

    A profile is much wider than the few orders it sums up, so the orders are moved
    instead, and no task holds more profiles when there are more customers.
    """
    return fact.repartition(rows // ORDERS_PER_TASK + 1, "customer_id")


def forecast_spend(fact: DataFrame, cutoff: str | dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast ``next_eur`` of each customer after ``cutoff`` as ``predicted_eur``.

    A linear model learns, from the last ``horizon_days`` up to the cutoff, how spend follows from
    the orders before them. It then sees all orders up to the cutoff, so later
    rows have no say. Without such a training period the customers' daily spend so far
    goes on.
    """
    day = F.lit(cutoff).cast("date")
    known = spend_profile(fact, day, horizon_days)
    past = spend_profile(fact.where(F.col("order_date") <= day), F.date_sub(day, horizon_days), horizon_days).checkpoint()
    labels = past.agg(F.count("*").alias("n"), F.var_pop("next_eur").alias("spread")).first()
    if labels.n < len(FEATURES) or not labels.spread:
        first = fact.where(F.col("order_date") <= day).agg(F.min("order_date").alias("first"))
        days = F.datediff(day, "first") + 1
        guess = with_scalars(known, first).withColumn("predicted", F.col(f"spend_{SPANS[-1]}") * SPANS[-1] / days * horizon_days)
    else:
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LinearRegression(featuresCol="features", labelCol="next_eur", predictionCol="predicted", regParam=0.1, elasticNetParam=0.0, solver="normal")
        guess = model.fit(vector.transform(past)).transform(vector.transform(known))
    # To the cent, so that the order of summation doesn't show.
    return guess.select("customer_id", "order_rows", "next_eur", F.round(F.greatest("predicted", F.lit(0.0)), 2).alias("predicted_eur"))


def customer_spend_forecast(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Each customer's forecast and actual spend in the 90 days after ``cutoff``."""
    shared_root(spark)
    fact = identified(dated_fact(spark, root)).select("customer_id", "order_date", "gross_eur")
    out = forecast_spend(by_customer(fact, Inputs(spark, root).raw("order_rows").count()), cutoff)
    return out.select("customer_id", "order_rows", F.col("next_eur").alias("actual_eur"), "predicted_eur")


# ---------------------------------------------------------------- categories


def best_candidates(sets: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """The ``most`` categories with the highest scores for each set, as ``(id, best)``.

    ``sets`` are ``(id, owned)``; ``links`` say of each category ``has`` how many of its buyers have
    another ``category`` too, and what that one's own popularity weighs. All candidates of a set are
    scored and ranked in the partition that holds the set, so only the sets are shuffled.
    """
    candidates = sets.count() * links.select("category").distinct().count()
    spread = sets.select("id", "owned").repartition(candidates // CANDIDATES_PER_TASK + 1, "id")
    met = join_dimension(spread.select("id", F.explode("owned").alias("has")), links, "has")
    scored = met.groupBy("id", "category").agg((F.sum("both") + F.max("weight")).alias("score"), F.bool_or(F.col("has") == F.col("category")).alias("owns")).where(~F.col("owns"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "category"))
    top = scored.withColumn("place", place).where(F.col("place") <= most)
    return top.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "category"))).alias("best"))


def recommend_categories(bought: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` categories each customer is likeliest to buy next, from ``(customer_id, category)``.

    A category scores by how many buyers of the customer's own categories have it too, as a share
    of those buyers; its share of all customers counts like ``PRIOR_BUYERS`` more of them. The
    score depends on the set of categories alone, so it is worked out once for each
    different set. Returns ``(customer_id, position, category)``.
    """
    spark = bought.sparkSession
    per_customer = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("category")).alias("owned"))
    owned = write_and_reload(spark, per_customer, work_path(spark, "category_sets", unique=True))
    sets = owned.groupBy("owned").count().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    buyers = sets.select(F.explode("owned").alias("category"), "count").groupBy("category").agg(F.sum("count").alias("buyers"))
    everyone = sets.agg(F.sum("count").alias("customers"), F.max(F.size("owned")).alias("largest"))
    share = with_scalars(buyers, everyone).select("category", "largest", (F.col("buyers") / F.col("customers")).alias("share")).checkpoint()

    # No set holds all of the most popular ones, so these leave enough to choose from.
    ranked = share.withColumn("place", F.row_number().over(Window.orderBy(F.desc("share"), "category")))
    popular = ranked.where(F.col("place") <= F.col("largest") + most).select("category")
    by_chance = share.select(F.col("category").alias("has")).crossJoin(F.broadcast(popular)).withColumn("both", F.lit(0).cast("long"))
    together = sets.select(F.explode("owned").alias("has"), "owned", "count").select("has", F.explode("owned").alias("category"), F.col("count").alias("both"))
    both = together.groupBy("has", "category").agg(F.sum("both").alias("both")).unionByName(by_chance).groupBy("has", "category").agg(F.sum("both").alias("both"))
    links = both.join(share.select("category", (F.col("share") * PRIOR_BUYERS).alias("weight")), "category").checkpoint()

    chosen = sets.select("id", "owned").join(best_candidates(sets, links, most), "id").select("owned", "best")
    listed = owned.join(chosen, "owned").select("customer_id", F.explode("best").alias("b"))
    return listed.select("customer_id", F.col("b.place").alias("position"), "b.category")


def category_recommendations(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Three categories for each customer that they haven't bought by ``cutoff``, and whether they did in the 90 days after."""
    shared_root(spark)
    # Each label is normalized once, not in every row.
    labels = Inputs(spark, root).order_data().select("product_category").distinct().checkpoint()
    names = labels.select("product_category", normalize_category("product_category").alias("category")).where("category != 'not defined'").checkpoint()
    fact = join_dimension(identified(dated_fact(spark, root)), names, "product_category").select("customer_id", "order_date", "category")
    day = F.lit(cutoff).cast("date")
    later = fact.where((F.col("order_date") > day) & (F.col("order_date") <= F.date_add(day, HORIZON_DAYS)))
    chosen = recommend_categories(fact.where(F.col("order_date") <= day).select("customer_id", "category"))
    bought = later.select("customer_id", "category").distinct().withColumn("later", F.lit(True))
    return chosen.join(bought, ["customer_id", "category"], "left").select("customer_id", "position", "category", F.coalesce("later", F.lit(False)).alias("bought_later"))
