"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.links import connected_groups
from statloom.llm.shingles import shingle_sets
from statloom.session import materialize

#: MinHash values of a text, and how many of them make a band; texts that agree in a band are compared.
HASHES, BAND = 125, 5
#: Values that are compared before each look at the odds.
STEP = 25
#: Texts whose shingles are held at once while a partition is read.
TOGETHER = 512

_RANDOM = np.random.RandomState(20)
FACTORS = _RANDOM.randint(0, 2**31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.randint(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(narrow), 4096):
        part = narrow[at:at + 4096]
        low = np.minimum(low, (part[None, :] * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1))
    return low


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each ``STEP`` values, the matches a pair needs to stay.

    With m of n values equal and every similarity equally likely before, a pair reaches ``threshold`` with the
    probability that n + 1 draws of that chance give at most m hits.  Below ``tolerance`` the pair is dropped.
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, 0
        while True:
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                break
            m += 1
        needed.append(m)
    return needed


def shared(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Number of common elements of every two of the sets."""
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = (np.cumsum(times > 1) - 1)[codes]
    keep = times[codes] > 1
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table @ table.T
    return common


def linked_pairs(signatures: np.ndarray, sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray,
                 threshold: float, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (rows, columns), those whose Jaccard similarity is ``threshold`` or more."""
    matches = np.zeros(len(rows), dtype=np.int32)
    for step, least in enumerate(needed):
        part = signatures[:, step * STEP:(step + 1) * STEP]
        matches += (part[rows] == part[columns]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        rows, columns, matches = rows[stay], columns[stay], matches[stay]
    if not len(rows):
        return rows, columns
    used, places = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    common = shared([sets[i] for i in used])[places[:len(rows)], places[len(rows):]].astype(np.float64)
    sizes = np.array([len(s) for s in sets])
    good = common >= threshold * (sizes[rows] + sizes[columns] - common) - 1e-9
    return rows[good], columns[good]


def roots(size: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The smallest position that each position is linked to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, rows, root[columns])
        np.minimum.at(root, columns, root[rows])
        root = root[root]
        if (root == before).all():
            return root


def describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, content`` (hash of the shingle set, null without words) and ``bands`` (hash of each band)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                sets = shingle_sets(part["text"], words)
                bands = []
                for s in sets:
                    cut = min_hashes(s).reshape(-1, BAND)
                    bands.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - 2**63
                                  for i, b in enumerate(cut)] if len(s) else None)
                content = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(content, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "content", "bands"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, content long, bands array<long>")


def compare_groups(members: DataFrame, threshold: float, tolerance: float, words: int) -> DataFrame:
    """Compare the texts of each group; ``members`` holds ``bundle, leader, part, other, block, leaders, doc_id, text``.

    Returns ``doc_id, root, n_links`` per member: a text it is linked to in the group (itself if none), and its
    links that no group with a smaller leader counts.
    """
    needed = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        frame = table.drop_columns(["text", "bundle"]).to_pandas()
        out = []
        for (leader, part, other), at in frame.groupby(["leader", "part", "other"]).indices.items():
            group = frame.iloc[at]
            sets = shingle_sets(table["text"].take(pa.array(at)).combine_chunks(), words)
            signatures = np.stack([min_hashes(s) for s in sets])
            block = group["block"].to_numpy()
            rows, columns = np.triu_indices(len(at), 1)
            if part != other:
                across = block[rows] != block[columns]
                rows, columns = rows[across], columns[across]
            rows, columns = linked_pairs(signatures, sets, rows, columns, threshold, needed)
            root = roots(len(at), rows, columns)
            earlier = [np.array([x for x in leaders if x < leader], dtype=np.int64) for leaders in group["leaders"]]
            if len(rows) and any(map(len, earlier)):
                new = shared(earlier)[rows, columns] == 0
                rows, columns = rows[new], columns[new]
            ids = group["doc_id"].to_numpy()
            out.append(pd.DataFrame({"doc_id": ids, "root": ids[root],
                                     "n_links": np.bincount(np.concatenate([rows, columns]), minlength=len(at))}))
        return pa.Table.from_pandas(pd.concat(out), schema=pa.schema(
            [("doc_id", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())]), preserve_index=False)

    return members.groupBy("bundle").applyInArrow(compare, "doc_id long, root long, n_links long")


def similar_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6,
                   block: int = 256) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more between their word shingles.

    Texts with the same shingles are one text, which its smallest ``doc_id`` stands for.  Texts that agree in a band
    of MinHash values are compared: value by value while the odds of reaching ``threshold`` stay above
    ``tolerance``, then exactly.  A pair at 0.8 is missed by all 25 bands about once in 20,000 times.  Large groups
    are compared in blocks of about ``block`` texts, each pair of blocks a task's work of its own, and only sums
    leave a task.

    Returns ``doc_id, group_id, n_links`` for every row: the smallest ``doc_id`` of its group and the number of other
    texts (not copies) that it is linked to.  A document without words is a group of its own.  ``doc_id`` is a
    number; repeated rows get the same result.
    """
    described = materialize(describe(docs, words), "min-hashes")
    texts = materialize(described.where("content is not null").groupBy("content")
                        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")), "distinct-texts")
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    leaders = materialize(banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"), "bands")
    found = materialize(banded.join(leaders, "band").select("doc_id", "leader").distinct(), "candidates")
    sizes = materialize(found.groupBy("leader").agg(F.ceil(F.count("*") / block).alias("blocks")), "group-sizes")
    known = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = (found.join(sizes, "leader").withColumn("block", own)
              .withColumn("next", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("part", F.least("block", "next")).withColumn("other", F.greatest("block", "next")))
    bundles = max(32, found.count() // block)
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("leader"), F.lit(bundles))).otherwise(
        F.xxhash64("leader", "part", "other"))
    wanted = docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id"])
    members = wanted.join(placed.withColumn("bundle", bundle).drop("next", "blocks").hint("merge"), "doc_id")
    links = materialize(compare_groups(members, threshold, tolerance, words), "text-links")
    groups = connected_groups(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    summary = materialize(
        texts.select("content", "doc_id").join(groups, F.col("doc_id") == F.col("id"), "left").drop("id")
        .join(counted, "doc_id", "left")
        .select("content", F.coalesce("group_id", "doc_id").alias("group_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links")), "text-groups")
    return (described.select("doc_id", "content").join(summary, "content", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies and number of links of every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
