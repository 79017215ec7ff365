"""Revenue reports over the euro order fact (corrected policy).

All reports start from the published fact - dated, known-shop orders with
euro amounts (see :mod:`tillroll.operators.enrich`). Sums run over exact
decimals with partial aggregation and become doubles only in the output.
Wherever a report needs a per-customer or per-market window, the fact is
first aggregated to (key, day) or (key, month) so the window sees a bounded
number of rows per key no matter how hot the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import month_start, utc_date
from tillroll.operators.aggregates import with_scalars
from tillroll.operators.enrich import enriched_output
from tillroll.operators.quantiles import value_at_ranks
from tillroll.plans.inputs import Inputs

GUEST_CUSTOMER = "C0000000000"


def dated_fact(spark: SparkSession, root: str) -> DataFrame:
    """The euro fact with exact decimal amounts, dated rows only."""
    return Inputs(spark, root).enriched().where(F.col("order_date").isNotNull())


def _dbl(c: Column | str, name: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").alias(name)


def enrich_orders_eur(spark: SparkSession, root: str) -> DataFrame:
    """Row-level order fact in euro: shop, market, currency, rate, gross, discount and net."""
    return enriched_output(Inputs(spark, root).enriched())


# ---------------------------------------------------------------- sums by key


def daily_by_market(fact: DataFrame) -> DataFrame:
    """(order_date, market) with exact decimal sums; the base of the daily reports."""
    return fact.groupBy("order_date", "market").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("gross_eur").alias("gross"),
        F.sum("discount_eur").alias("discount"),
        F.sum("net_eur").alias("net"),
    )


def daily_net_revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross, discount and net revenue in euro per market."""
    d = daily_by_market(dated_fact(spark, root))
    return d.select("order_date", "market", "order_rows", _dbl("gross", "gross_eur"),
                    _dbl("discount", "discount_eur"), _dbl("net", "net_eur"))


def monthly_net_revenue_by_shop(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net revenue, order rows and distinct customers per shop."""
    fact = dated_fact(spark, root).withColumn("month", month_start("order_date"))
    return fact.groupBy("shop_id", "month").agg(
        F.count(F.lit(1)).alias("order_rows"),
        _dbl(F.sum("net_eur"), "net_eur"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_development_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How the order rows and net revenue of each sales month grew with every month of loads.

    A sales month has a row for each calendar month from its first to its last load,
    those without loads included. Rows are counted per pair of months first,
    so the running totals go over a handful of rows.
    """
    fact = dated_fact(spark, root).select(month_start("order_date").alias("sales_month"), month_start(utc_date("loaded_at")).alias("load_month"), "net_eur")
    loads = fact.groupBy("sales_month", "load_month").agg(F.count("*").alias("rows"), F.sum("net_eur").alias("net"))
    span = F.expr("sequence(min(load_month), max(load_month), INTERVAL 1 MONTH)")
    months = loads.groupBy("sales_month").agg(span.alias("months"), F.sum("rows").alias("all_rows"))
    months = months.select("sales_month", "all_rows", F.explode("months").alias("load_month"))
    so_far = Window.partitionBy("sales_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    grown = months.join(loads, ["sales_month", "load_month"], "left").withColumn("order_rows", F.sum("rows").over(so_far))
    return grown.select("sales_month", "load_month", "order_rows", _dbl(F.sum("net").over(so_far), "net_eur"), (F.col("order_rows") * 100.0 / F.col("all_rows")).cast("double").alias("complete_pct"))


def revenue_rollup_market_category(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue by market and category with market subtotals and a grand total.

    ``rollup`` computes all three levels in one aggregation; grouping_id
    tells a subtotal from a detail group whose key is NULL in the data.
    """
    r = dated_fact(spark, root).rollup("market", "product_category").agg(
        F.sum("net_eur").alias("net"), F.count(F.lit(1)).alias("order_rows"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "market_category").when(F.col("gid") == 1, "market").otherwise("total")
    return r.select(level.alias("level"), "market", "product_category", _dbl("net", "net_eur"), "order_rows")


def top_categories_per_market(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest net revenue in each market."""
    per = dated_fact(spark, root).groupBy("market", "product_category").agg(F.sum("net_eur").alias("net"))
    per = per.where(F.col("net").isNotNull())
    order = Window.partitionBy("market").orderBy(F.col("net").desc(), F.col("product_category").asc())
    ranked = per.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("market", F.col("position").cast("int"), "product_category", _dbl("net", "net_eur"))


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest net revenue across all shops.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so no full sort is needed.
    """
    per = dated_fact(spark, root).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_eur").alias("net"), F.count(F.lit(1)).alias("order_rows")
    )
    top = per.where(F.col("net").isNotNull()).orderBy(F.col("net").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("net").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "customer_id", _dbl("net", "net_eur"), "order_rows"
    )


def distinct_customers_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers and order rows per market."""
    return dated_fact(spark, root).groupBy("market").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("order_rows")
    )


# ---------------------------------------------------------------- windows over days and months


def rolling_7day_revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per market over the trailing seven calendar days, for every day with sales."""
    d = daily_by_market(dated_fact(spark, root)).withColumn("dn", F.unix_date("order_date"))
    last7 = Window.partitionBy("market").orderBy("dn").rangeBetween(-6, 0)
    return d.select("order_date", "market", _dbl(F.sum("net").over(last7), "net_eur_7d"))


def month_to_date_revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative net revenue per market from the first of the month through each day with sales."""
    d = daily_by_market(dated_fact(spark, root)).withColumn("month", month_start("order_date"))
    mtd = Window.partitionBy("market", "month").orderBy("order_date").rangeBetween(Window.unboundedPreceding, 0)
    return d.select("order_date", "market", _dbl(F.sum("net").over(mtd), "net_eur_mtd"))


def month_columns(first_year: int = 2029, last_year: int = 2030) -> list[str]:
    return [f"m{y}_{m:02d}" for y in range(first_year, last_year + 1) for m in range(1, 13)]


def revenue_pivot_market_by_month(spark: SparkSession, root: str, first_year: int = 2029, last_year: int = 2030) -> DataFrame:
    """Market-by-month grid of net revenue, one column per month of the given years."""
    cols = month_columns(first_year, last_year)
    fact = dated_fact(spark, root).withColumn("ym", F.date_format("order_date", "'m'yyyy_MM"))
    wide = fact.groupBy("market").pivot("ym", cols).agg(F.sum("net_eur"))
    return wide.select("market", *[_dbl(c, c) for c in cols])


def market_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each market's percent share of the month's total net revenue."""
    fact = dated_fact(spark, root).withColumn("month", month_start("order_date"))
    per = fact.groupBy("month", "market").agg(F.sum("net_eur").alias("net")).where(F.col("net").isNotNull())
    total = F.sum("net").over(Window.partitionBy("month"))
    share = F.try_divide(F.col("net").cast("double") * F.lit(100.0), total.cast("double"))
    return per.select("month", "market", _dbl("net", "net_eur"), share.alias("share_pct"))


def shop_revenue_rank_within_market(spark: SparkSession, root: str) -> DataFrame:
    """Rank shops within their market by net revenue (ties share a rank)."""
    per = dated_fact(spark, root).groupBy("shop_id", "market").agg(F.sum("net_eur").alias("net"))
    per = per.where(F.col("net").isNotNull())
    rank = F.rank().over(Window.partitionBy("market").orderBy(F.col("net").desc()))
    return per.select("shop_id", "market", _dbl("net", "net_eur"), rank.cast("int").alias("rank_in_market"))


def revenue_by_weekday_and_market(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per market and weekday (1 = Monday) with the average per trading day."""
    fact = dated_fact(spark, root).withColumn("weekday", ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int"))
    g = fact.groupBy("market", "weekday").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("net_eur").alias("net"),
        F.count_distinct("order_date").alias("trading_days"),
    )
    return g.select(
        "market", "weekday", "order_rows", _dbl("net", "net_eur"), "trading_days",
        F.try_divide(F.col("net").cast("double"), F.col("trading_days").cast("double")).alias("avg_net_per_day"),
    )


# ---------------------------------------------------------------- categories


def discount_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of gross revenue given away as discounts, per category."""
    g = dated_fact(spark, root).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count(F.when(F.col("discount_eur") > 0, True)).alias("discounted_rows"),
        F.sum("gross_eur").alias("gross"),
        F.sum("discount_eur").alias("discount"),
    )
    return g.select(
        "product_category", "order_rows", "discounted_rows", _dbl("gross", "gross_eur"),
        _dbl("discount", "discount_eur"),
        F.try_divide(F.col("discount").cast("double") * F.lit(100.0), F.col("gross").cast("double")).alias("discount_pct"),
    )


def order_value_median_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median and maximum order line value per category."""
    fact = dated_fact(spark, root).select("product_category", F.col("gross_eur").cast("double").alias("v"))
    med = value_at_ranks(fact, "product_category", "v", {"median": 0.5})
    return med.select(
        "product_category", F.col("n").cast("bigint").alias("n"), F.col("median").alias("median_gross_eur"),
        F.col("max_value").alias("max_gross_eur"),
    )


def value_bucket(gross: Column) -> Column:
    """Fixed order-value buckets, lower bounds inclusive."""
    return (
        F.when(gross.isNull(), "unknown")
        .when(gross < 0, "negative")
        .when(gross < 10, "[0,10)")
        .when(gross < 25, "[10,25)")
        .when(gross < 50, "[25,50)")
        .when(gross < 100, "[50,100)")
        .when(gross < 250, "[100,250)")
        .otherwise("[250,inf)")
    )


def order_value_histogram_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Order line values in euro per market, counted in fixed buckets."""
    fact = dated_fact(spark, root).withColumn("bucket", value_bucket(F.col("gross_eur")))
    g = fact.groupBy("market", "bucket").agg(F.count(F.lit(1)).alias("order_rows"), F.sum("net_eur").alias("net"))
    return g.select("market", "bucket", "order_rows", _dbl("net", "net_eur"))


def category_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """How often two categories are bought by one customer in one shop on one day.

    Baskets are reduced to their sorted set of distinct categories (a set
    aggregate merged map-side, bounded by the number of categories) and
    counted per distinct set first; pairs (and each category paired with
    itself, which counts its baskets) are then generated once per distinct
    set, weighted by its basket count, not once per basket. The per-category
    counts are attached with windows over the small pair table.
    """
    fact = dated_fact(spark, root).where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER)
    )
    basket = ["customer_id", "shop_id", "order_date"]
    sets = fact.groupBy(*basket).agg(F.array_sort(F.collect_set("product_category")).alias("cats"))
    weighted = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("w"))
    pairs_with_self = F.flatten(F.transform(
        "cats",
        lambda x, i: F.transform(F.slice("cats", i + 1, F.size("cats")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
    ))
    counts = weighted.select(F.explode(pairs_with_self).alias("p"), "w").groupBy(
        F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")
    ).agg(F.sum("w").alias("baskets"))
    own = F.when(F.col("category_a") == F.col("category_b"), F.col("baskets"))
    with_singles = counts.select(
        "*",
        F.max(own).over(Window.partitionBy("category_a")).alias("baskets_a"),
        F.max(own).over(Window.partitionBy("category_b")).alias("baskets_b"),
    )
    return with_singles.where(F.col("category_a") < F.col("category_b")).select(
        "category_a", "category_b", F.col("baskets").cast("bigint"), F.col("baskets_a").cast("bigint"),
        F.col("baskets_b").cast("bigint"),
    )


# ---------------------------------------------------------------- customers


def customer_months(fact: DataFrame) -> DataFrame:
    """(customer_id, month, net, rows, first_month): the fact reduced to customer-months.

    The per-customer window that finds the first month runs over at most
    one row per month, so a customer with a third of all rows is no
    heavier than any other.
    """
    cm = fact.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("net_eur").alias("net"), F.count(F.lit(1)).alias("rows"))
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def customer_first_order_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts by month of first order: active customers and net revenue in each later month."""
    cm = customer_months(dated_fact(spark, root))
    g = cm.groupBy(F.col("first_month").alias("cohort_month"), F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("net").alias("net")
    )
    since = F.months_between("activity_month", "cohort_month").cast("int")
    return g.select("cohort_month", "activity_month", since.alias("months_since"), "customers", _dbl("net", "net_eur"))


def new_vs_returning_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's customers and net revenue split into first-month and returning customers."""
    cm = customer_months(dated_fact(spark, root)).withColumn("is_new", F.col("month") == F.col("first_month"))
    zero = F.lit(0).cast("double")
    g = cm.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), True)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), True)).alias("returning_customers"),
        F.sum(F.when(F.col("is_new"), F.col("net"))).alias("new_net"),
        F.sum(F.when(~F.col("is_new"), F.col("net"))).alias("ret_net"),
    )
    return g.select(
        "month", "new_customers", "returning_customers",
        F.coalesce(F.col("new_net").cast("double"), zero).alias("new_net_eur"),
        F.coalesce(F.col("ret_net").cast("double"), zero).alias("returning_net_eur"),
    )


# ---------------------------------------------------------------- sketches and samples


def approx_distinct_customers_by_market(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per market from a HyperLogLog++ sketch (mergeable across partitions)."""
    return dated_fact(spark, root).groupBy("market").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate")
    )


def approx_order_value_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of order value per category (mergeable sketch)."""
    fact = dated_fact(spark, root).where(F.col("gross_eur").isNotNull()).select(
        "product_category", F.col("gross_eur").cast("double").alias("v")
    )
    g = fact.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("product_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def heavy_hitter_customers(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Customers holding at least ``share`` of all order rows, with their row counts.

    Counts come from a partially aggregated group-by (one partial count per
    customer and partition is shuffled); the total is summed from those
    counts and attached by a broadcast join, so the fact is read once.
    """
    fact = dated_fact(spark, root).where(F.col("customer_id").isNotNull())
    counts = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.agg(F.sum("rows_estimate").alias("N"))
    return with_scalars(counts, total).where(
        F.col("rows_estimate") >= F.col("N") * F.lit(share)
    ).select("customer_id", "rows_estimate")


def bernoulli_keep(fraction: float, seed: int, *identity: str) -> Column:
    """Keep a row with probability ``fraction``, decided by a seeded hash of its identity.

    The decision depends only on the seed and the identity columns, never on
    partitioning or row order, so a rerun with the same seed keeps the same
    rows; distinct identities are decided independently.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_revenue_by_market(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20290101) -> DataFrame:
    """Net revenue per market estimated from a seeded 1% Bernoulli sample of order rows.

    Each physical row - identical copies included - is kept or not by a
    seeded hash of its file and its position in that file, so the sample
    needs no shuffle and a rerun with the same seed keeps the same rows.
    """
    fact = Inputs(spark, root).enriched(with_position=True).where(F.col("order_date").isNotNull())
    sample = fact.where(bernoulli_keep(fraction, seed, "row_file", "row_index"))
    g = sample.groupBy("market").agg(F.count(F.lit(1)).alias("sampled_rows"), F.sum("net_eur").alias("net"))
    estimate = F.coalesce(F.col("net").cast("double"), F.lit(0.0)) / F.lit(fraction)
    return g.select("market", "sampled_rows", estimate.alias("net_eur_estimate"))
