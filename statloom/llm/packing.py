"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.ranking import with_running_total
from statloom.llm.tokens import encoder
from statloom.session import materialize

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                    with_ids: bool = False) -> DataFrame:
    """Token pieces of every document, none longer than ``capacity``.

    A document is its token ids (null text: none) and ``end_id``.  Only a longer one is cut, into pieces of
    ``capacity`` tokens of which the first may be shorter.  Columns: ``doc_id, piece, start, length, ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), and ``ids`` if asked for.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends if len(ids) > capacity else [len(ids)]):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()))
                                + ((part.astype("int64"),) if with_ids else ()))
                    start = end
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE + ", ids array<long>" * with_ids)


class Sequences:
    """Groups of sequences with the same free space: ``space, number, slots``.

    A slot ``(length, offset, rank)`` says that the group's n-th sequence holds, at ``offset``, the piece whose
    rank among all pieces of that length is ``rank + n``.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = {n: c for n, c in counts.items() if c}
        self.used = dict.fromkeys(counts, 0)
        self.capacity = capacity
        self.groups: list[tuple[int, int, list[tuple[int, int, int]]]] = []

    def take(self, length: int, number: int) -> int:
        rank = self.used[length]
        self.used[length] += number
        self.left[length] -= number
        if not self.left[length]:
            del self.left[length]
        return rank

    def fix(self, number: int, *lengths: int) -> None:
        """Close ``number`` sequences that hold one piece of each of the lengths."""
        slots, offset = [], 0
        for n in lengths:
            slots.append((n, offset, self.take(n, number)))
            offset += n
        self.groups.append((self.capacity - offset, number, slots))

    def reduce(self) -> None:
        """Fix sets of pieces that dominate every other set with one of their pieces.

        Two pieces that fill a sequence dominate, since whatever else stands beside the first fits where the
        second was.  So does a piece with the longest one that fits beside it, if no three pieces fit there and no two
        are longer together.
        """
        for n in sorted(self.left, reverse=True):
            other = self.capacity - n
            if other == 0:
                self.fix(self.left[n], n)
            elif other == n and self.left.get(n, 0) > 1:
                half = self.left[n] // 2
                first = self.take(n, half)
                self.groups.append((0, half, [(n, 0, first), (n, n, self.take(n, half))]))
            elif other < n and other in self.left:
                self.fix(min(self.left[n], self.left[other]), n, other)
        for n in sorted(self.left, reverse=True):
            while self.left.get(n) and (other := self.partner(n)) is not None:
                number = min(self.left[n], self.left.get(other, 0)) if other != n else self.left[n] // 2
                if other == n:
                    first = self.take(n, number)
                    self.groups.append((self.capacity - 2 * n, number, [(n, 0, first), (n, n, self.take(n, number))]))
                elif other:
                    self.fix(number, n, other)
                else:
                    self.fix(self.left[n], n)

    def partner(self, n: int) -> int | None:
        """The piece that is at least as good beside a piece of ``n`` as any other set; 0 if none fits, None if unknown."""
        space, few = self.capacity - n, []
        for length in sorted(self.left):
            few += [length] * min(3, self.left[length] - (length == n))
            if len(few) >= 3:
                break
        if not few or few[0] > space:
            return 0
        if sum(few[:3]) <= space and len(few) >= 3:
            return None
        fitting = [length for length in sorted(self.left) if length <= space and self.left[length] > (length == n)]
        best_pair, low, high = 0, 0, len(fitting) - 1
        while low <= high:
            if fitting[low] + fitting[high] > space:
                high -= 1
            else:
                if low < high or self.left[fitting[low]] - (fitting[low] == n) > 1:
                    best_pair = max(best_pair, fitting[low] + fitting[high])
                low += 1
        return fitting[-1] if fitting[-1] >= best_pair else None

    def best_fit(self) -> None:
        """Put each remaining piece, longest first, into the sequence with the least space that holds it."""
        open_groups: list[tuple[int, int]] = []
        held: dict[int, tuple[int, int, list[tuple[int, int, int]]]] = {}

        def keep(space: int, number: int, slots: list[tuple[int, int, int]]) -> None:
            if number:
                key = len(held)
                held[key] = (space, number, slots)
                insort(open_groups, (space, key))

        def fill(space: int, number: int, slots: list[tuple[int, int, int]], length: int, each: int) -> None:
            offset = self.capacity - space
            ranks = [self.take(length, number) for _ in range(each)]
            keep(space - each * length, number,
                 slots + [(length, offset + i * length, r) for i, r in enumerate(ranks)])

        for length in sorted(self.left, reverse=True):
            while count := self.left.get(length, 0):
                at = bisect_left(open_groups, (length, -1))
                if at < len(open_groups):
                    space, key = open_groups.pop(at)
                    _, number, slots = held[key]
                else:
                    space, slots = self.capacity, []
                    number = -(-count // (self.capacity // length))
                each = min(space // length, count)
                filled = min(number, count // each)
                fill(space, filled, slots, length, each)
                keep(space, number - filled, [(n, o, r + filled) for n, o, r in slots])
        self.groups += [held[key] for _, key in open_groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: ``length, rank, sequence, offset``, sorted.

    A row holds for the pieces of that length from ``rank`` up to the next row's; sequences go up with the rank.
    The plan depends on the number of pieces per length only, so its size is bounded by ``capacity``.
    """
    plan = Sequences(counts, capacity)
    plan.reduce()
    plan.best_fit()
    rows, sequence = [], 0
    for _, number, slots in plan.groups:
        rows += [(n, rank, sequence, offset) for n, offset, rank in slots]
        sequence += number
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces so that they fill few sequences of at most ``capacity`` tokens.

    Pieces that provably belong together are fixed first, the rest goes where it fits best.  Both steps work on
    the number of pieces per length; the pieces themselves are then numbered per length and placed where they are.
    Repeated rows are separate pieces.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    held = spark.sparkContext.broadcast({n: tuple(g[c].to_numpy() for c in ("rank", "sequence", "offset"))
                                         for n, g in plan.groupby("length")})
    numbered = with_running_total(
        pieces.withColumn("_one", F.lit(1)), "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)), ["doc_id", "piece"], "_one", "_rank").drop("_one")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype="int64"), np.zeros(len(batch), dtype="int64")
            for length, rows in batch.groupby("length").indices.items():
                ranks, sequences, offsets = held.value[length]
                rank = batch["_rank"].to_numpy()[rows]
                at = np.searchsorted(ranks, rank, side="right") - 1
                sequence[rows], offset[rows] = sequences[at] + rank - ranks[at], offsets[at]
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize documents and pack their pieces; see ``tokenize_pieces`` and ``pack_pieces``."""
    return pack_pieces(materialize(tokenize_pieces(docs, tokenizer_file, capacity, end_id), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
