"""Mixing sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.ranking import with_running_total
from statloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 1 << 16


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times all words.  No
    source gives more than ``most_repeats`` times its size; what it cannot give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: most_repeats * sizes[s] for s in full}
        left -= sum(most_repeats * sizes[s] for s in full)
        free -= full
    return targets


def van_der_corput(index: np.ndarray, bits: int = 48) -> np.ndarray:
    """Points in [0, 1): the binary digits of ``index`` mirrored at the point."""
    value = np.zeros(len(index), dtype=np.uint64)
    rest = index.astype(np.uint64)
    for _ in range(bits):
        value = (value << np.uint64(1)) | (rest & np.uint64(1))
        rest >>= np.uint64(1)
    return value / float(1 << bits)


def schedule_slots(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Order in which blocks of the sources are read: ``slot, source_no, turn`` (turn: the source's n-th slot).

    Source i gets exactly ``blocks[i]`` slots.  Slot n reads the source whose stretch of the cumulative shares
    holds the n-th van der Corput point, so any stretch of the schedule has nearly the wanted mix.  The few slots
    by which such points miss a source's number are moved to the end.
    """
    total = sum(blocks)
    bounds = np.cumsum(blocks) / max(total, 1)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            source = np.searchsorted(bounds[:-1], van_der_corput(b["slot"].to_numpy()), side="right")
            yield pd.DataFrame({"slot": b["slot"], "source_no": source.astype("int32"), "one": 1})

    picked = (spark.range(total).withColumnRenamed("id", "slot")
              .mapInPandas(pick, "slot long, source_no int, one long"))
    ranked = materialize(with_running_total(picked, "source_no", F.floor(F.col("slot") / STRETCH), ["slot"], "one",
                                            "turn").drop("one"), "slots")
    wanted = spark.createDataFrame([(i, n) for i, n in enumerate(blocks)], "wanted_no int, wanted long")
    found = ranked.groupBy("source_no").agg(F.count("*").alias("found"))
    missing = (wanted.join(found, F.col("wanted_no") == F.col("source_no"), "left")
               .withColumn("found", F.coalesce("found", F.lit(0))).where("found < wanted")
               .select(F.col("wanted_no").alias("source_no"),
                       F.explode(F.sequence("found", F.col("wanted") - 1)).alias("turn"))
               .select((F.lit(total) + F.col("turn")).alias("slot"), "source_no", "turn"))
    within = (ranked.join(F.broadcast(wanted), F.col("source_no") == F.col("wanted_no")).where("turn < wanted")
              .select("slot", "source_no", "turn"))
    return within.unionByName(missing)


def mix_sources(docs: DataFrame, block_words: int = 1024, seed: int = 7, **targets) -> tuple[DataFrame, DataFrame]:
    """Sizes per document and the reading schedule of the mix.

    A document's size is its number of words (null text: 0).  Inside a source, documents are shuffled by a hash of
    ``doc_id`` and ``seed`` and cut into blocks of ``block_words`` words; a source whose target exceeds its size
    starts again from its first block.  The last block is cut where the target is reached.  ``targets`` go to
    ``source_targets``; the driver holds one number per source.

    Returns ``sizes`` (``doc_id, source, size, source_size, target``) and ``schedule`` (``slot, doc_id, first_word,
    n_words``).  The same input and seed give the same schedule.  Documents without words are never scheduled.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("place")), "document-sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = source_targets(sizes, **targets)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    rows, blocks = [], []
    for number, s in enumerate(names):
        words = math.floor(wanted[s])
        passes, rest = divmod(words, sizes[s]) if sizes[s] else (0, 0)
        per_pass = math.ceil(sizes[s] / block_words)
        blocks.append(passes * per_pass + math.ceil(rest / block_words))
        rows.append((number, s, sizes[s], float(wanted[s]), max(per_pass, 1), passes, rest))
    sources = F.broadcast(spark.createDataFrame(
        rows, "source_no int, name string, source_size long, target double, per_pass long, passes long, rest long"))
    sizes_out = (sized.join(sources, sized["source"].eqNullSafe(sources["name"]))
                 .select("doc_id", "source", "size", "source_size", "target", "source_no", "place"))
    placed = with_running_total(sizes_out.where("size > 0").select("doc_id", "source_no", "size", "place"),
                                "source_no", F.shiftright("place", 54), ["place", "doc_id"], "size", "start")
    pieces = (placed.withColumn("end", F.col("start") + F.col("size"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((F.col("end") - 1) / block_words)))))
    slots = (schedule_slots(spark, blocks).join(sources, "source_no")
             .select("slot", "source_no", F.pmod("turn", "per_pass").alias("block"),
                     F.when(F.floor(F.col("turn") / F.col("per_pass")) < F.col("passes"), F.col("source_size"))
                     .otherwise(F.col("rest")).alias("limit")))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words, "limit")
    schedule = (pieces.join(slots, ["source_no", "block"])
                .select("slot", "doc_id", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
                .where("n_words > 0"))
    return sizes_out.drop("source_no", "place"), schedule


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Words that the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    Each of the rows that repeat a ``doc_id`` has the words taken of all of them.
    """
    sizes, schedule = mix_sources(docs, **options)
    taken = schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    return taken_words(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
