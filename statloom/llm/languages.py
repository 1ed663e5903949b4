"""Language spans of mixed-language text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: First code points of the blocks of a script; the letters before the first one are Latin.
SCRIPTS = {0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic", 0x900: "Devanagari",
           0x980: "Bengali", 0xA00: "other Indic", 0xE00: "Thai", 0xE80: "other Asian", 0x10A0: "Georgian",
           0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana",
           0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han"}
SCRIPT_STARTS = np.array(list(SCRIPTS))
SCRIPT_NAMES = ["Latin", *dict.fromkeys(n for n in SCRIPTS.values() if n != "Latin")]
SCRIPT_CODES = np.array([0, *(SCRIPT_NAMES.index(n) for n in SCRIPTS.values())])

#: Cells that letter triples are hashed to, and characters that are worked on at once.
CELLS = 1 << 15
TOGETHER = 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def lower_case(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


class Words:
    """Words (runs of letters) of some texts: their places, scripts and letter triples."""

    def __init__(self, texts: list[str]) -> None:
        joined = "\n".join(["", *map(lower_case, texts), ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_letter = letters()[codes]
        plain = np.where(is_letter, codes, 0).astype(np.uint32)
        self.at = np.flatnonzero(is_letter)
        mix = plain[self.at - 1] * np.uint32(0x9E3779B1) ^ plain[self.at] * np.uint32(0x85EBCA77)
        mix = (mix ^ plain[self.at + 1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        self.cells = (mix >> np.uint32(17)).astype(np.int64)
        self.first = np.flatnonzero(~is_letter[self.at - 1])
        self.start = self.at[self.first]
        self.size = np.diff(np.append(self.first, len(self.at)))
        self.script = SCRIPT_CODES[np.searchsorted(SCRIPT_STARTS, codes[self.start], side="right")]
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(begins, self.start, side="right") - 1
        self.start = self.start - begins[self.text]


def batches_of(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of texts of about ``TOGETHER`` characters."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= TOGETHER or i + 1 == len(texts):
            yield start, i + 1
            start, chars = i + 1, 0


def learn_languages(docs: DataFrame, least_share: float = 0.01) -> pd.DataFrame:
    """Per language, the odds of each cell of letter triples and the scripts that it is written in.

    Counts the letters of all documents whose ``lang`` is not null.  The model has one row per language: ``lang,
    odds`` (log probability by cell), ``scripts`` (whether a script has ``least_share`` of the letters or more).
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = found.setdefault(lang, np.zeros(CELLS + len(SCRIPT_NAMES), dtype=np.int64))
                texts = texts.tolist()
                for a, b in batches_of(texts):
                    words = Words(texts[a:b])
                    total[:CELLS] += np.bincount(words.cells, minlength=CELLS)
                    total[CELLS:] += np.bincount(words.script, words.size, len(SCRIPT_NAMES)).astype(np.int64)
        for lang, total in found.items():
            cells = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": total[cells]})

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInPandas(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
            .toPandas())
    model = []
    for lang, group in rows.groupby("lang"):
        total = np.zeros(CELLS + len(SCRIPT_NAMES))
        total[group["cell"]] = group["n"]
        odds = np.log((total[:CELLS] + 0.1) / (total[:CELLS].sum() + 0.1 * CELLS))
        model.append((lang, odds.astype(np.float32), total[CELLS:] >= least_share * total[CELLS:].sum()))
    return pd.DataFrame(model, columns=["lang", "odds", "scripts"])


def best_path(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the language of each word that makes a text's sum of scores less ``penalty`` per switch largest.

    Texts are walked side by side, longest first, so that a step works on all words at one place of their texts.
    """
    owners, first, length = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    place = np.arange(len(text)) - np.repeat(first, length)
    rank = np.repeat(np.argsort(order), length)
    active = np.searchsorted(-length[order], -np.arange(1, length.max() + 1), side="right")
    begin = np.concatenate([[0], np.cumsum(active)])
    slot = begin[place] + rank
    by_step = np.empty_like(scores)
    by_step[slot] = scores
    stayed = np.ones(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int32)
    value = by_step[:active[0]].copy()
    for step in range(1, len(active)):
        a, b = begin[step], begin[step + 1]
        now = value[:b - a]
        best[a:b] = now.argmax(axis=1)
        moved = now.max(axis=1, keepdims=True) - penalty
        np.greater_equal(now, moved, out=stayed[a:b])
        np.maximum(now, moved, out=now)
        now += by_step[a:b]
    state = value.argmax(axis=1)
    label = np.empty(len(scores), dtype=np.int32)
    for step in range(len(active) - 1, -1, -1):
        a, b = begin[step], begin[step + 1]
        now = state[:b - a]
        label[a:b] = now
        if step:
            kept = stayed[np.arange(a, b), now]
            state[:b - a] = np.where(kept, now, best[a:b])
    return label[slot]


SPANS = "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


def label_languages(docs: DataFrame, model: pd.DataFrame, penalty: float = 12.0,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Languages of every text: ``doc_id, lang_pred, score, spans``.

    A word's script leaves the languages written in it (all, if there is none); its letter triples score them.
    Viterbi then labels the words, paying ``penalty`` for each switch.  ``spans`` are runs of words of one language
    in code points, end exclusive; ``lang_pred`` has the most letters, ``score`` is its share of them.  A text
    that is null or has no letter gets ``und``, 0 and no spans.  Each row is judged alone.  ``carried`` columns are
    passed on, which saves a join.
    """
    langs = model["lang"].tolist()
    odds = np.stack(model["odds"]).T.copy() if langs else np.zeros((CELLS, 1), np.float32)
    scripts = np.stack(model["scripts"]).T if langs else np.zeros((len(SCRIPT_NAMES), 1), bool)
    barred = np.where(scripts | ~scripts.any(axis=1, keepdims=True), 0, -1000).astype(np.float32)

    def label(texts: list[str]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        words = Words(texts)
        if not len(words.start) or not langs:
            yield from [(UNKNOWN, 0.0, [])] * len(texts)
            return
        scores = np.add.reduceat(odds[words.cells], words.first) + barred[words.script]
        label = best_path(scores, words.text, penalty)
        change = np.flatnonzero(np.append(True, (np.diff(label) != 0) | (np.diff(words.text) != 0)))
        last = np.append(change[1:], len(label)) - 1
        spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        for t, a, b, n in zip(words.text[change], words.start[change], words.start[last] + words.size[last],
                              label[change], strict=True):
            spans[t].append((int(a), int(b), langs[n]))
        share = np.zeros((len(texts), len(langs)))
        np.add.at(share, (words.text, label), words.size)
        for found, row in zip(spans, share, strict=True):
            yield (langs[row.argmax()], float(row.max() / row.sum()), found) if found else (UNKNOWN, 0.0, found)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in batches_of(texts):
                out = pd.DataFrame(list(label(texts[a:b])), columns=["lang_pred", "score", "spans"])
                out.insert(0, "doc_id", batch["doc_id"].to_numpy()[a:b])
                yield out.assign(**{c: batch[c].to_numpy()[a:b] for c in carried})

    schema = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select("doc_id", "text", *carried).mapInPandas(read, SPANS + schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
