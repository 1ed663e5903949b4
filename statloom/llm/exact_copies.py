"""Exact deduplication of whole texts by a tree merge of digest runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import materialize

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def find_exact_copies(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For each document, the one that stays of all documents with the same text.

    Texts are the same when they agree after deleting ASCII white space; a null text is an empty one.  The
    longest original text stays, then the smallest ``doc_id``.

    Documents are dealt to ``runs`` runs.  A run is reduced to one row per digest: its best document and its
    number of copies.  Each round merges ``fan_in`` neighbouring runs, which sort by digest and keep the best
    of the equal ones, until one run is left; digests count as equal only if the text lengths agree too.  The
    final choice goes back to the first runs, so no task sees more of a text's copies than one run holds.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.  Rows that repeat a
    ``doc_id`` with the same text share its decision.  An empty input gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, WHITE_SPACE, "")
    rows = materialize(docs.select(
        "doc_id", F.sha2(plain, 256).alias("digest"), F.char_length(plain).alias("plain_chars"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        F.struct((-F.char_length(text)).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                 F.col("doc_id").alias("id")).alias("place")), "digests")
    same = ["digest", "plain_chars"]
    first = rows.groupBy(*same, "run").agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    merged, left = first, runs
    while left > 1:
        merged = (merged.groupBy(*same, F.floor(F.col("run") / fan_in).alias("run"))
                  .agg(F.min("place").alias("place"), F.sum("copies").alias("copies")))
        left = math.ceil(left / fan_in)
    repeated = materialize(merged.where("copies > 1")
                           .select(*same, F.col("place.id").alias("keep_id"), "copies"), "repeated-texts")
    choices = first.select(*same, "run").join(repeated, same)
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(choices, [*same, "run"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, over all documents."""
    return find_exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))


EXACT_COPIES_SQL = r"""
with plain as (
  select doc_id, length(coalesce(text, '')) as n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents)
select doc_id, first_value(doc_id) over (partition by text_sha256 order by n desc, doc_id) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over (partition by text_sha256 order by n desc, doc_id) as kept, text_sha256
from plain
"""
