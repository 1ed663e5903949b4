"""Removal of lines that repeat across many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import materialize


def line_keys(text: Column, min_chars: int) -> Column:
    """What identifies each line of a text that is not blank: an array of ``place`` (from 0) and ``keys``.

    A key is a hash and a length of text without outer white space.  A line of at least ``min_chars`` characters has
    one, its own.  A shorter one can be an ordinary sentence that many texts share by chance, so it is taken together
    with the line before it and with the line after it, blank ones skipped; if it is the whole text, it stands alone.
    """
    bare = lambda line: F.trim(F.regexp_replace(line, r"[\x09-\x0D]", " "))
    key = lambda *lines: F.struct(F.xxhash64(*lines).alias("hash"), sum(map(F.length, lines), F.lit(0)).alias("chars"))
    filled = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("place"), bare(line).alias("line"))),
                      lambda x: x["line"] != "")

    def keys(lines: Column, x: Column, i: Column) -> Column:
        line, before, after = x["line"], F.get(lines, i - 1)["line"], F.get(lines, i + 1)["line"]
        pairs = F.array_compact(F.array(F.when(before.isNotNull(), key(before, line)), F.when(after.isNotNull(), key(line, after))))
        alone = (F.length(line) >= min_chars) | (F.size(lines) == 1)
        return F.struct(x["place"].alias("place"), F.when(alone, F.array(key(line))).otherwise(pairs).alias("keys"))

    # The outer array of one element holds the lines, so that they are split once and not again for every line.
    return F.flatten(F.transform(F.array(filled), lambda lines: F.transform(lines, lambda x, i: keys(lines, x, i))))


def without_places(text: Column, places: Column) -> Column:
    """A text without the lines at ``places`` (from 0)."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def spread_lines(lines: DataFrame, min_sites: int, precision: int = 8, margin: float = 0.5) -> DataFrame:
    """Lines found on at least ``min_sites`` sites: ``key, n_sites, first_id``.

    ``lines`` holds ``key, site, doc_id``.  Each line's sites are gathered in a HyperLogLog sketch of
    2^``precision`` cells, merged by aggregation, so a line that is on every page costs no more than any
    other.  An estimate within ``margin`` of ``min_sites`` is replaced by an exact distinct count.
    """
    spread = materialize(
        lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("n_sites"),
                                 F.min("doc_id").alias("first_id"))
        .where(F.col("n_sites") >= min_sites * (1 - margin)), "line-spread")
    sure = F.col("n_sites") > min_sites * (1 + margin)
    near = spread.where(~sure).select("key", "first_id")
    exact = (lines.select("key", "site").join(near.select("key"), "key", "left_semi").distinct()
             .groupBy("key").agg(F.count("*").alias("n_sites")).where(F.col("n_sites") >= min_sites))
    return spread.where(sure).select("key", "n_sites", "first_id").unionByName(
        near.join(exact, "key").select("key", "n_sites", "first_id"))


def remove_boilerplate_lines(docs: DataFrame, min_sites: int = 5, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that repeat across sites; all columns stay, ``n_removed_lines`` is added.

    A line that is on ``min_sites`` sites or more (column ``source``; null counts as one site) stays only in the
    document with the smallest ``doc_id`` that holds it, so a text that was copied to many sites survives once.  A line
    under ``min_chars`` characters counts where the line before or after it is the same, too (see ``line_keys``).
    Other lines keep their order and their text.  A null text stays null, an empty one empty; lines that repeat inside
    one document are not touched unless they are boilerplate.
    """
    found = line_keys(F.col("text"), min_chars)
    lines = materialize(
        docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"),
                    F.explode(F.flatten(F.transform(found, lambda x: x["keys"]))).alias("key")), "lines")
    common = materialize(spread_lines(lines, min_sites), "boilerplate-lines")
    removals = materialize(
        lines.join(common, "key").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("doc_id").alias("_line_doc")).agg(F.collect_set("key").alias("_line_keys")), "removed-lines")
    # Both sides grow with the documents: never a broadcast, and the texts need no sorting.
    joined = docs.join(removals.hint("shuffle_hash"), docs["doc_id"] == removals["_line_doc"], "left")
    removed = F.transform(F.filter(line_keys(docs["text"], min_chars), lambda x: F.arrays_overlap(x["keys"], F.col("_line_keys"))),
                          lambda x: x["place"])
    marked = joined.select(*(docs[c] for c in docs.columns if c != "n_removed_lines"),
                           F.when(F.col("_line_keys").isNotNull(), removed).alias("_line_places"))
    columns = [F.when(F.col("_line_places").isNull(), F.col("text")).otherwise(
        without_places(F.col("text"), F.col("_line_places"))).alias("text") if c == "text" else F.col(f"`{c}`")
        for c in docs.columns if c != "n_removed_lines"]
    return marked.select(*columns, F.coalesce(F.size("_line_places"), F.lit(0)).cast("long").alias("n_removed_lines"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after cross-site boilerplate lines were taken out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs).select("doc_id", "text", "n_removed_lines")
