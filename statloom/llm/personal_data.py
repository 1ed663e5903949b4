"""Personal data in text, found by labelers that vote."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import materialize

KINDS = ["email", "ip", "card", "phone"]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms that only count when the votes speak for them.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(] ?at ?[\])] ?[\w-]{1,63}(?: ?[\[(] ?dot ?[\])] ?[\w-]{1,63})+"),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![\w.])"),
    "phone": re.compile(r"(?<![\w+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w.-])"),
}
#: What a find of each kind tends to begin or end with: common top-level domains, first digits of card issuers,
#: documentation-free address ranges and country codes.
GAZETTEER = {
    "email": re.compile(r"\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|ca|it|nl|ch|at)$", re.I),
    "ip": re.compile(r"^(?!0|127|255|22[4-9]|23[0-9]|24[0-9])"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)"),
    "phone": re.compile(r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])"),
}
#: Words that tend to stand near a find of each kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|correo|courriel|schreib\w*)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login|adresse|direcci[oó]n)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|visa|mastercard|amex|payment|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|t[eé]l\w*|telefon\w*|tel[eé]fono)\b", re.I),
}
LABELERS = ["regex", "gazetteer", "context"]
NEAR = 40


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from the ``@`` so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def strict_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Finds of the strict patterns: leftmost, without overlap inside a kind."""
    for start, end in emails(text):
        yield start, end, "email"
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), m.end(), "card"
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            yield m.start(), m.end(), "phone"


def votes(text: str, start: int, end: int, kind: str, strict: bool) -> int:
    """One bit per labeler that says yes."""
    found = text[start:end]
    near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
    return strict + 2 * bool(GAZETTEER[kind].search(found)) + 4 * bool(CONTEXT[kind].search(near))


def candidates(text: str) -> list[tuple[int, int, str, bool, int]]:
    """Finds of the strict patterns, and of the looser ones where they overlap none: with votes."""
    if not re.search(r"[0-9@\[(]", text):
        return []
    found = [(a, b, k, True) for a, b, k in strict_spans(text)]
    ends = sorted((a, b) for a, b, _, _ in found)
    starts = [a for a, _ in ends]
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            before = np.searchsorted(starts, m.end()) - 1
            if before < 0 or ends[before][1] <= m.start():
                found.append((m.start(), m.end(), kind, False))
    return [(a, b, k, s, votes(text, a, b, k, s)) for a, b, k, s in sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))]


def estimate(counts: pd.DataFrame, rounds: int = 100) -> pd.DataFrame:
    """Expectation-maximisation over the number of candidates per ``kind, votes``: adds ``belief``.

    Each labeler says yes to a true find and to a false one with its own two rates, whatever the others say; each
    kind has its own share of true finds.  The first belief is the share of yes votes.
    """
    bits = (counts["votes"].to_numpy()[:, None] >> np.arange(len(LABELERS))) & 1
    n, kind = counts["n"].to_numpy(dtype=float), counts["kind"].to_numpy()
    belief = (bits.mean(axis=1) + 0.1) / 1.2
    for _ in range(rounds):
        share = {k: (n * belief)[kind == k].sum() / n[kind == k].sum() for k in set(kind)}
        yes = ((n * belief) @ bits + 1) / ((n * belief).sum() + 2)
        wrong = ((n * (1 - belief)) @ bits + 1) / ((n * (1 - belief)).sum() + 2)
        prior = np.clip([share[k] for k in kind], 1e-6, 1 - 1e-6)
        true = prior * np.prod(np.where(bits, yes, 1 - yes), axis=1)
        false = (1 - prior) * np.prod(np.where(bits, wrong, 1 - wrong), axis=1)
        belief = true / (true + false)
    return counts.assign(belief=belief)


def features(kind: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Inputs of the span classifier: a constant, the kind and the votes."""
    bits = (votes[:, None] >> np.arange(len(LABELERS))) & 1
    return np.hstack([np.ones((len(kind), 1)), kind[:, None] == np.array(KINDS), bits]).astype(float)


def train(counts: pd.DataFrame, rounds: int = 50, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on the estimated beliefs, each weighted by its number of candidates."""
    x, y, n = features(counts["kind"].to_numpy(), counts["votes"].to_numpy()), counts["belief"].to_numpy(), counts["n"]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - ridge * weights
        curve = (x * (n * p * (1 - p)).to_numpy()[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return weights


FOUND = "doc_id long, found array<struct<start:long,end:long,kind:string,strict:boolean,votes:int>>"


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Personal data of every text: ``doc_id, found``, an array of ``start, end, kind, strict, score``.

    Three labelers vote on each candidate: the strict pattern of its kind, a gazetteer of usual beginnings and
    endings, and words near it.  Votes are counted over all documents (at most one row per kind and combination of
    votes), expectation-maximisation estimates how far each labeler can be trusted, and a classifier trained on the
    outcome scores the spans.  Strict finds always stay; others need a score of ``least``.

    Places are code points, end exclusive, sorted by start, then kind.  A null or empty text has an empty array.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [candidates(t or "") for t in batch["text"]]})

    found = materialize(docs.select("doc_id", "text").mapInPandas(read, FOUND), "personal-data")
    counts = (found.select(F.explode("found").alias("f")).groupBy("f.kind", "f.votes").agg(F.count("*").alias("n"))
              .toPandas().sort_values(["kind", "votes"], ignore_index=True))
    weights = train(estimate(counts)) if len(counts) else np.zeros(1 + len(KINDS) + len(LABELERS))
    by_kind = F.create_map(*[F.lit(x) for k, w in zip(KINDS, weights[1:], strict=False) for x in (k, float(w))])

    def scored(f):
        total = F.lit(float(weights[0])) + by_kind[f["kind"]]
        for bit, w in enumerate(weights[1 + len(KINDS):]):
            total += F.shiftright(f["votes"], bit).bitwiseAND(1) * F.lit(float(w))
        return F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"),
                        f["strict"].alias("strict"), (1 / (1 + F.exp(-total))).alias("score"))

    kept = F.filter(F.transform("found", scored), lambda f: f["strict"] | (f["score"] >= least))
    return found.select("doc_id", kept.alias("found"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number of finds per kind and all spans of every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    strict = F.filter("found", lambda f: f["strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    number = lambda kind: F.size(F.filter(strict, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(strict), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
