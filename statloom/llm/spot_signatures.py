"""Document fingerprints from the words that follow common words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import materialize

#: Room for rounding where a size is compared with a share of another one.
SLACK = 1e-9

#: Common words of English, French, German and Spanish, after which a signature begins.
ANCHORS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
           "this", "to", "was", "with",
           "au", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour",
           "que", "qui", "sur", "un", "une",
           "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
           "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "y")


def spots(text: Column, chain: int = 3, anchors: tuple[str, ...] = ANCHORS) -> Column:
    """Sorted distinct hashes of a text's spots: an anchor and the ``chain`` content words that follow it.

    Words are runs of letters and digits in lower case; anchors inside a chain are skipped.  A text without a spot
    (a null text is an empty one) has one hash, that of its words.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(words, f" (?=(?:{'|'.join(anchors)}) )", " ~")
    # A run of anchors is read once, together with the content words after it.
    anchor, content = "~[^ ]+", " [^ ~]+"
    run = f"(?: {anchor})"
    found = F.regexp_extract_all(marked, F.lit(rf"(?=({run}++{content}(?:{run}*+{content}){{{chain - 1}}})){run}++"), F.lit(1))
    number = lambda s: F.shiftrightunsigned(F.xxhash64(s), 32)
    parts = F.transform(found, lambda s: F.struct(
        F.array_distinct(F.split(F.regexp_extract(s, f"^ ({anchor}{run}*+)", 1), " ")).alias("anchors"),
        F.regexp_replace(s, run, "").alias("words")))
    hashes = F.flatten(F.transform(parts, lambda p: F.transform(p["anchors"], lambda a: number(F.concat(a, p["words"])))))
    return F.array_sort(F.array_distinct(F.when(F.size(found) > 0, hashes).otherwise(F.array(number(F.trim(words))))))


def fingerprint(hashes: Column) -> Column:
    """Hashes as text: hexadecimal numbers with commas between them."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots; 0 without a comparison where their sizes rule out ``least``."""
    common = F.size(F.array_intersect(a, b))
    possible = F.least(F.size(a), F.size(b)) >= F.lit(least) * F.greatest(F.size(a), F.size(b)) - SLACK
    return F.when(possible, common / (F.size(a) + F.size(b) - common)).otherwise(0.0)


def with_spots(docs: DataFrame, column: str = "text", name: str = "spots") -> DataFrame:
    """Add the spots of a text column."""
    return docs.withColumn(name, spots(F.col(column)))


def distinct_sets(rows: DataFrame, name: str) -> DataFrame:
    """``<name>`` (the smallest ``doc_id``), ``spots, n_spots, n_docs`` of each set of spots that occurs."""
    return (rows.groupBy("spots").agg(F.min("doc_id").alias(name), F.count("*").alias("n_docs"))
            .withColumn("n_spots", F.size("spots")))


def rarest_spots(sets: DataFrame, name: str, uses: DataFrame, threshold: float) -> DataFrame:
    """The rarest spots of each set, so many that any set as alike as ``threshold`` has one of them among its own."""
    ranked = (sets.select(name, "n_spots", F.explode("spots").alias("spot")).join(uses, "spot", "left")
              .groupBy(name, "n_spots")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n_uses", F.lit(0)), "spot"))).alias("ranked")))
    number = F.col("n_spots") - F.ceil(F.col("n_spots") * threshold - SLACK).cast("int") + 1
    return ranked.select(name, "n_spots", F.explode(F.slice("ranked", F.lit(1), number)["spot"]).alias("spot"))


def find_alike(wanted: DataFrame, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Search ``docs`` for documents whose spots are like those of the ``wanted`` ones.

    Both hold ``doc_id, text``.  Documents with the same spots are one class, named after its smallest ``doc_id``, and
    are compared once.  Sets of spots are partitioned by size, each reaching from a power of 1 / ``threshold`` to the
    next, so that a set meets only its own partition and the two beside it.  There, sets that share one of their
    rarest spots are compared if their sizes allow ``threshold``.  No pair is missed.

    Returns ``doc_id, class_id, n_docs, likeness``: a row per wanted document and class that is alike, its own class
    in ``docs`` included.  Null and empty texts are alike; repeated wanted rows are repeated.
    """
    asked_rows = materialize(with_spots(wanted.select("doc_id", "text")).drop("text"), "wanted-spots")
    asked = materialize(distinct_sets(asked_rows, "asked_id"), "wanted-sets")
    sets = materialize(distinct_sets(with_spots(docs.select("doc_id", "text")), "class_id"), "spot-sets")
    uses = materialize(sets.select(F.explode("spots").alias("spot")).groupBy("spot").agg(F.count("*").alias("n_uses")),
                       "spot-uses")
    part = F.floor(F.log("n_spots") / math.log(1 / threshold) + SLACK)
    stored = rarest_spots(sets, "class_id", uses, threshold).withColumn("part", part).withColumnRenamed("n_spots", "n")
    probes = (rarest_spots(asked, "asked_id", uses, threshold)
              .withColumn("part", F.explode(F.sequence(part - 1, part + 1))))
    possible = F.least("n", "n_spots") >= threshold * F.greatest("n", "n_spots") - SLACK
    pairs = probes.join(stored, ["spot", "part"]).where(possible).select("asked_id", "class_id").distinct()
    alike = (pairs.join(asked.select("asked_id", F.col("spots").alias("asked_spots")), "asked_id")
             .join(sets.select("class_id", "spots", "n_docs"), "class_id")
             .withColumn("likeness", likeness(F.col("asked_spots"), F.col("spots"), threshold))
             .where(F.col("likeness") >= threshold).drop("spots"))
    return (asked_rows.join(alike, asked_rows["spots"] == alike["asked_spots"])
            .select("doc_id", "class_id", "n_docs", "likeness"))
