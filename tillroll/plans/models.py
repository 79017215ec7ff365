"""Customer segmentation and revenue forecasting over the euro order fact.

Both models are fitted by Spark: k-means runs on MLlib (k-means|| start,
distributed Lloyd iterations), and the forecast is a per-market least-squares
trend plus a day-of-week profile, fitted with aggregate functions so every
market is one group of at most ``history_days`` daily points.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import with_scalars
from tillroll.plans.reports import GUEST_CUSTOMER, daily_by_market, dated_fact
from tillroll.session import shared_root

# ---------------------------------------------------------------- segments


def rfm_features(fact: DataFrame) -> DataFrame:
    """Recency (days before the last order day of any identified customer),
    frequency (order rows) and monetary value (net euro) per identified
    customer; the guest id is left out."""
    people = fact.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER))
    per = people.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("net_eur"), F.lit(0)).cast("double").alias("monetary_eur"),
    )
    as_of = per.agg(F.max("last_order").alias("as_of"))
    return with_scalars(per, as_of).select(
        "customer_id",
        F.datediff("as_of", "last_order").alias("recency_days"),
        "frequency",
        "monetary_eur",
    )


def segment_customers(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers on standardized (recency, log frequency, signed log monetary)."""
    prepared = features.select(
        "*",
        F.col("recency_days").cast("double").alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        (F.signum("monetary_eur") * F.log1p(F.abs("monetary_eur"))).alias("f_monetary"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "customer_id", "recency_days", "frequency", "monetary_eur", F.col("segment").cast("int")
    )


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Segment customers by recency, frequency and net revenue with k-means.

    The per-customer features are checkpointed (to the shared checkpoint
    folder) because scaling, the k-means passes and the final assignment
    each read them; without it every pass would re-derive them from orders.
    """
    shared_root(spark)
    return segment_customers(rfm_features(dated_fact(spark, root)).checkpoint(), k=k)


# ---------------------------------------------------------------- forecast


def daily_series(daily: DataFrame) -> DataFrame:
    """Each market's net revenue from its first day to the last day of all markets, days without sales as 0."""
    last = daily.agg(F.max("order_date").alias("last_day"))
    span = daily.groupBy("market").agg(F.min("order_date").alias("first_day")).crossJoin(F.broadcast(last))
    days = span.select("market", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("order_date"))
    joined = days.join(daily.select("market", "order_date", "net"), ["market", "order_date"], "left")
    return joined.select(
        "market", "order_date", "last_day",
        F.datediff("order_date", "last_day").alias("t"),
        F.coalesce(F.col("net"), F.lit(0)).cast("double").alias("y"),
        ((F.dayofweek("order_date") + 5) % 7 + 1).alias("weekday"),
    )


def fit_trend_weekday(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-market least-squares line y = a + b t, and the mean residual per weekday."""
    line = series.groupBy("market").agg(
        F.max("last_day").alias("last_day"),
        F.covar_pop("t", "y").alias("cty"),
        F.var_pop("t").alias("vt"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
    )
    slope = F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(F.lit(0.0))
    line = line.select("market", "last_day", slope.alias("slope"), (F.col("my") - slope * F.col("mt")).alias("intercept"))
    resid = series.join(line.select("market", "slope", "intercept"), "market").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))
    )
    profile = resid.groupBy("market", "weekday").agg(F.avg("r").alias("effect"))
    spread = resid.join(profile, ["market", "weekday"]).groupBy("market").agg(
        F.stddev_pop(F.col("r") - F.col("effect")).alias("residual_sd")
    )
    return line.join(spread, "market", "left"), profile


def forecast(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily net revenue per market for the ``horizon_days`` after the last day with sales in any, from the whole history.

    Markets are wrapped in a struct meanwhile, so that rows without a market join each other too.
    """
    series = daily_series(daily.withColumn("market", F.struct("market")))
    line, profile = fit_trend_weekday(series)
    ahead = line.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_days")
    ).withColumn("forecast_date", F.date_add("last_day", F.col("horizon_days")))
    ahead = ahead.withColumn("weekday", (F.dayofweek("forecast_date") + 5) % 7 + 1)
    out = ahead.join(profile, ["market", "weekday"], "left")
    yhat = F.col("intercept") + F.col("slope") * F.col("horizon_days") + F.coalesce(F.col("effect"), F.lit(0.0))
    return out.select(
        "market.market", "forecast_date", F.col("horizon_days").cast("int"),
        yhat.alias("net_eur_forecast"),
        (yhat - 1.96 * F.coalesce(F.col("residual_sd"), F.lit(0.0))).alias("lower_95"),
        (yhat + 1.96 * F.coalesce(F.col("residual_sd"), F.lit(0.0))).alias("upper_95"),
    )


def revenue_forecast_by_market(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Forecast daily net revenue in euro per market for the next four weeks.

    The daily series (markets x days) is checkpointed once, since the fit
    reads it several times.
    """
    shared_root(spark)
    daily = daily_by_market(dated_fact(spark, root)).checkpoint()
    return forecast(daily, horizon_days)
