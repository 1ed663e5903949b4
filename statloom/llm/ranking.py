"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import materialize


def with_running_total(rows: DataFrame, group: str, bucket: Column, order: list[str], value: str,
                       name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``bucket`` cuts a group into consecutive stretches of the order ``bucket, *order``.  Each stretch is
    summed on its own and then shifted by the total of the stretches before it, so a group that holds a
    large share of all rows is still spread over many tasks.  Null groups form one group.
    """
    cut = materialize(rows.withColumn("_bucket", bucket), "running-total")
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (cut.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
              .select(F.col(group).alias("_group"), F.col("_bucket").alias("_stretch"),
                      F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = cut.join(shifts, cut[group].eqNullSafe(shifts["_group"]) & (cut["_bucket"] == shifts["_stretch"]))
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_shift")
    return joined.withColumn(name, total).drop("_bucket", "_group", "_stretch", "_shift")
