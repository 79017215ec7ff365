"""Join strategy choice and exact rank selection, on small rows the tests build."""

import math
import random

from pyspark.sql import functions as F

from tillroll.operators.joins import checked_broadcast, fits_broadcast, join_dimension


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_beyond_the_bound_is_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(1000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
        dim = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
        assert fits_broadcast(dim, 100) and not fits_broadcast(dim, 10)
        small = join_dimension(fact, dim, "k", max_rows=100)
        large = join_dimension(fact, dim, "k", max_rows=10)
        assert "BroadcastHashJoin" in physical_plan(small)
        assert "BroadcastHashJoin" not in physical_plan(large)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
        assert checked_broadcast(dim, 10) is dim
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
