"""Connected groups from pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.session import materialize


def _point_to_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """For each id, link its neighbours (all larger ones, or all smaller ones and itself) to its least neighbour."""
    if only_larger:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .withColumn("least", F.least("node", "least")), "least-neighbours")
    linked = pairs.join(least, F.col("a") == F.col("node"))
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .where("a > b").distinct())


def connected_groups(pairs: DataFrame) -> DataFrame:
    """``id, group_id`` for every id in the pairs ``a, b``: the smallest id that it is connected to.

    Alternates two steps that hang every id on a smaller one until only stars are left.  Ids are numbers; pairs
    with a null or twice the same id link nothing.  The rounds grow with the logarithm of the longest chain.
    """
    now = materialize(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    state = None
    while True:
        now = materialize(_point_to_least(_point_to_least(now, True), False), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct())
        state = seen
