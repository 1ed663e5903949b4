"""Each document beside the next one by id, without sorting all of them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_guests(docs: DataFrame, stretches: int = 1024) -> DataFrame:
    """Cut the ids into up to ``stretches`` of about equally many rows; each also gets the document that follows its last.

    The borders are quantiles of ``doc_id``, so an id far from the others doesn't crowd the rest into one stretch.
    """
    fractions = [i / stretches for i in range(1, stretches)]
    borders = docs.agg(F.percentile_approx("doc_id", fractions, 20 * stretches)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(borders))]).cast("array<long>")
    cut = docs.withColumn("stretch", F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))).cast("long"))
    firsts = sorted(tuple(r) for r in cut.groupBy("stretch").agg(F.max("doc_id")).collect())
    guests = [(doc_id, firsts[(i + 1) % len(firsts)][0]) for i, (_, doc_id) in enumerate(firsts)]
    hosts = F.broadcast(docs.sparkSession.createDataFrame(guests, "doc_id long, stretch long"))
    return cut.withColumn("guest", F.lit(False)).unionByName(docs.join(hosts, "doc_id").withColumn("guest", F.lit(True)))


def with_next(both: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by descending ``doc_id``; the first follows the last.

    ``both`` comes from ``with_guests``, with any columns added since.
    """
    order = Window.partitionBy("stretch").orderBy("guest", F.desc("doc_id"))
    for c in columns:
        both = both.withColumn(f"next_{c}", F.lead(c).over(order))
    return both.where("not guest").drop("guest", "stretch")
