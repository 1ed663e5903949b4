"""Words that belong together: phrases far more frequent than their parts suggest."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.session import materialize

#: Capital letters become small, tabs spaces, and the marks and line breaks that end a piece line breaks.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
#: Bits of a mark for frequent phrases; in 2 ** 27 of them, 16 MB, hashes of many millions still seldom meet.
CELL_BITS = 27


class WordIndex:
    """One direction of an index over a sequence of word numbers; 0 stands between pieces of text.

    All places of the sequence are sorted by the ``depth`` words that begin there, so that the places of a phrase of up to
    that many words are one interval.  Of each place, the index holds the word before it.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        key, most = words.astype(np.int64), int(words.max()) + 1
        for i in range(1, depth):
            if int(key.max()) >= (1 << 62) // most:
                key = np.unique(key, return_inverse=True)[1]
            key = key * most + np.roll(words, -i)
        before = np.roll(words, 1)[np.argsort(key)].astype(np.int64)
        walk = np.sort(before << 32 | np.arange(len(words)))
        self.walk, self.before = walk & 0xFFFFFFFF, (walk >> 32).astype(np.int32)

    def extend(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put every possible word before each of some phrases, given by their intervals.

        Returns ``phrase, word, start, size``: the number of the old phrase, the added word (0 for a break), and the new interval.
        The places before which a word stands keep their order in the interval of that word, so its part that
        belongs to a phrase is where the walk by words meets that phrase's places.
        """
        owner = np.full(len(self.walk), -1, dtype=np.int32)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        owner[np.repeat(start, size) + inside] = np.repeat(np.arange(len(start), dtype=np.int32), size)
        owner = owner[self.walk]
        change = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (self.before[1:] != self.before[:-1])))
        sizes = np.diff(np.append(change, len(owner)))
        kept = owner[change] >= 0
        return owner[change][kept], self.before[change][kept], change[kept], sizes[kept]


def count_phrases(words: np.ndarray, longest: int,
                  keep: Callable[[np.ndarray], np.ndarray] = lambda phrases: np.ones(len(phrases), dtype=bool),
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct phrases of 1 to ``longest`` words, as rows of word numbers, and how often each occurs.

    Phrases grow by a word on the left and on the right in turn, those that ``keep`` leaves.  Each has an interval in the index
    of the sequence and one in that of the reversed sequence; when one of them is extended, the other shrinks to the part that
    has the new word.  An index is as deep as the longest phrase that it extends.
    """
    numbers, sizes = np.unique(words, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    real = numbers > 0
    phrases, size, left, right = numbers[real, None], sizes[real], starts[real], starts[real]
    forward = WordIndex(words, longest // 2 * 2 - 1) if longest > 1 else None
    backward = WordIndex(words[::-1], (longest - 1) // 2 * 2) if longest > 2 else None
    for length in range(1, longest + 1):
        if length > 1:
            to_left = length % 2 == 0
            index, near, far = (forward, left, right) if to_left else (backward, right, left)
            phrase, word, near, grown = index.extend(near, size)
            if length < longest:
                order = np.argsort(phrase.astype(np.int64) << 32 | word)
                passed = np.cumsum(grown[order]) - grown[order]
                first = np.flatnonzero(np.append(True, np.diff(phrase[order]) != 0)) if len(order) else order
                passed -= np.repeat(passed[first], np.diff(np.append(first, len(order))))
                shift = np.empty_like(passed)
                shift[order] = passed
                far = far[phrase] + shift
            real = word > 0
            phrases = np.column_stack([word[real], phrases[phrase[real]]] if to_left else [phrases[phrase[real]], word[real]])
            size = grown[real]
            if length < longest:
                left, right = (near[real], far[real]) if to_left else (far[real], near[real])
        yield phrases, size
        if length < longest:
            kept = keep(phrases)
            phrases, size, left, right = phrases[kept], size[kept], left[kept], right[kept]


def numbered_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts and, in their order, the number of each word from 1; 0 where a piece ends."""
    plain = b"\n".join([*texts, b""]).translate(PLAIN).replace(b"\n", b" \n ")
    plain = re.sub(b"  +", b" ", plain).removeprefix(b" ")
    ends = np.flatnonzero(np.frombuffer(plain, dtype=np.uint8) == 32) + 1
    offsets = np.append(0, ends).astype(np.int64)
    cut = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(plain)])
    coded = cut.dictionary_encode()
    names = pc.utf8_rtrim(coded.dictionary.cast(pa.large_string()), " ")
    number = np.arange(1, len(names) + 1, dtype=np.int32)
    number[pc.equal(names, "\n").to_numpy(zero_copy_only=False)] = 0
    return names, number[coded.indices.to_numpy()]


def shard_phrases(texts: dict[str, list[bytes]], lengths: range, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` of the phrases of some lengths; ``frequent`` marks the cells of those that may be longer."""
    names, langs, parts, number = [pa.array([""], pa.large_string())], [""], [np.zeros(1, dtype=np.int32)], 0
    for lang, found in texts.items():
        words, codes = numbered_words(found)
        names.append(words)
        langs += [lang] * len(words)
        parts.append(np.where(codes > 0, codes + number, 0).astype(np.int32))
        number += len(words)
    words, langs = pa.concat_arrays(names), pa.array(langs, pa.string())
    if frequent is not None:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))

    def marked(phrases: np.ndarray) -> np.ndarray:
        if frequent is None or phrases.shape[1] != lengths.start - 1:
            return np.ones(len(phrases), dtype=bool)
        cell = np.zeros(len(phrases), dtype=np.uint64)
        for column in phrases.T:
            cell = cell << np.uint64(1) ^ hashes[column]
        cell &= np.uint64((1 << CELL_BITS) - 1)
        return (frequent[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1

    for phrases, sizes in count_phrases(np.concatenate(parts), lengths.stop - 1, marked):
        length = phrases.shape[1]
        if length not in lengths:
            continue
        if length > 1 and length == lengths.start and frequent is not None:
            kept = marked(phrases[:, 1:]) & marked(phrases[:, :-1])
            phrases, sizes = phrases[kept], sizes[kept]
        for a in range(0, len(phrases), 50_000):
            part = phrases[a:a + 50_000]
            text = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in part.T), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(part[:, 0])), text.cast(pa.string()),
                                              pa.array(sizes[a:a + 50_000].astype(np.int64))], ["lang", "phrase", "n"])


def frequent_cells(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for the hash of every phrase."""
    hashes = F.transform(F.split("phrase", " ", -1), lambda w: F.xxhash64(w))
    mask = F.lit((1 << CELL_BITS) - 1)
    cell = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: F.shiftleft(a, 1).bitwiseXOR(h)).bitwiseAND(mask) + 1
    bits = np.zeros(1 << CELL_BITS - 3, dtype=np.uint8)
    for row in (phrases.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()):
        bits[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, together: int = 32_000_000) -> DataFrame:
    """How often each word, and each phrase of up to ``longest`` words that is found ``least`` times, occurs per language.

    Texts of some ``together`` bytes form a shard with an index of its own, however many languages it has; a longer text
    has a larger shard.  The counts of all shards are added.  Words and pairs are counted first, then each further length.  A phrase is
    extended only if its hash is that of a phrase which is frequent in the whole corpus, since no longer one can
    occur more often; the marks for this have a fixed size.  Returns ``lang, phrase, length, n``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = None
    for lengths in [range(1, min(longest, 2) + 1), *(range(n, n + 1) for n in range(3, longest + 1))]:
        held_cells = None if counts is None else spark.sparkContext.broadcast(
            frequent_cells(counts.where(F.col("length") == lengths.start - 1)))

        def read(batches: Iterator[pa.RecordBatch], lengths: range = lengths, cells: Broadcast | None = held_cells) -> Iterator[pa.RecordBatch]:
            frequent = None if cells is None else cells.value
            held, size = defaultdict(list), 0
            for batch in batches:
                for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), strict=True):
                    held[lang].append(text)
                    size += len(text)
                    if size >= together:
                        yield from shard_phrases(held, lengths, frequent)
                        held, size = defaultdict(list), 0
            if held:
                yield from shard_phrases(held, lengths, frequent)

        # A shard has a phrase once, so there is nothing to gain from adding before the exchange.
        found = (texts.mapInArrow(read, "lang string, phrase string, n long").repartition("lang", "phrase")
                 .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                 .where((F.col("n") >= least) | ~F.contains("phrase", F.lit(" ")))
                 .withColumn("length", F.size(F.split("phrase", " ", -1))))
        found = materialize(found, "phrase-counts")
        counts = found if counts is None else counts.unionByName(found)
    return counts


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    Texts (null: empty) are cut at ``.,;:!?`` and line breaks; words are what spaces and tabs separate, with A to Z in lower case.
    A phrase of 2 to ``longest`` words that occurs ``least`` times or more (a) is cut in two at every place; the parts
    occur l and r times.  Its score is the least a * a / (l * r) in millionths, rounded down, of which the first counts.  Phrases go if
    a longer one around them occurs in ``cover`` of 100 cases or more.

    Returns ``lang`` (null: ``und``), ``rank, phrase, a, l, r, n`` (words of the language) ``, score``.  Ties are broken by
    ``a``, then the phrase's bytes.  Repeated rows count each time; no phrases give no rows.
    """
    counts = phrase_counts(docs, longest, least)
    words = counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = counts.where(F.col("n") >= least)
    found = frequent.where("length > 1")

    def part(first: str, size: str) -> str:
        return f"array_join(slice(split(phrase, ' ', -1), {first}, {size}), ' ')"

    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("first", F.expr(part("1", "k"))).withColumn("rest", F.expr(part("k + 1", "length - k"))))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    cuts = (cuts.withColumn("above", (exact("n") * exact("n")).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"))
            .withColumn("below", exact("l") * exact("r")).withColumn("score", F.expr("above div below")))
    scored = cuts.groupBy("lang", "phrase", "length", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (found.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", F.expr(part("at", "size")).alias("phrase")).agg(F.max("n").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * cover)))
    # Ranking in two steps keeps a language with many phrases out of a single task.
    best = [F.desc("cut.score"), F.desc("n"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return (ranked.join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("words").alias("n"), F.col("cut.score").alias("score")))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language of the documents."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
