"""Phrase counts and collocations against plain Python, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from statloom.llm.phrases import find_collocations, phrase_counts

COLUMNS = "doc_id long, text string, lang string, phrase string"


def counted(rows, longest=3):
    found = defaultdict(Counter)
    for _, text, lang, _ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", low):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return found


def best(rows, least, top):
    out = []
    for lang, f in counted(rows).items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        words = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, le, r, words, -s) for i, (s, a, p, le, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["New", "york", "a", "Ä", "b\x1c", "xx", "x\x00", "É!", "q.", "r\n", "\t", "城市"]
    made = [(i, " ".join(pick.choices(words, range(12, 0, -1), k=pick.randrange(60))), pick.choice(["en", "fr", None]), "x")
            for i in range(120)]
    return [*made, *made[:3], (None, None, "en", None), (1, "", "en", None), (2, " .. \n", None, None), (3, "The the the the", "de", None),
            (4, "again and " * 20_000, "en", None)]


def test_counts_of_small_and_large_shards(spark, rows):
    want = {(lang, " ".join(p)): n for lang, f in counted(rows, 4).items() for p, n in f.items() if n > 1 or len(p) == 1}
    for together in (200, 10**9):
        got = phrase_counts(spark.createDataFrame(rows, COLUMNS), 4, 2, together).collect()
        assert {(r["lang"], r["phrase"]): r["n"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("least, top", [(10, 2000), (2, 7)])
def test_collocations_match_plain_python(spark, rows, least, top):
    got = find_collocations(spark.createDataFrame(rows, COLUMNS), least=least, top=top).collect()
    assert sorted(map(tuple, got)) == best(rows, least, top)


def test_no_texts_have_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], COLUMNS)).count() == 0
