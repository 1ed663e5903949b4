"""Small brute-force checks and inputs that are out of the ordinary; all texts are made up for the tests."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statloom.llm.languages import best_path
from statloom.llm.main_text import extract_main_text
from statloom.llm.packing import Sequences
from statloom.llm.spot_signatures import ANCHORS, spots


def fewest_bins(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(i: int, free: list[int]) -> None:
        nonlocal best
        if i == len(items):
            best = min(best, len(free))
        elif len(free) < best:
            for j in {space: j for j, space in enumerate(free) if space >= items[i]}.values():
                place(i + 1, [*free[:j], free[j] - items[i], *free[j + 1:]])
            place(i + 1, [*free, capacity - items[i]])

    place(0, [])
    return best


def test_small_packings_are_the_best_possible():
    pick = random.Random(1)
    for _ in range(200):
        items = sorted((pick.randrange(1, 21) for _ in range(pick.randrange(1, 9))), reverse=True)
        plan = Sequences(Counter(items), 20)
        plan.reduce()
        plan.best_fit()
        placed = Counter()
        for _, number, slots in plan.groups:
            placed.update({length: 0 for length, *_ in slots})
            for length, *_ in slots:
                placed[length] += number
        assert placed == Counter(items) and sum(n for _, n, _ in plan.groups) == fewest_bins(items, 20), items


def test_two_pieces_are_fixed_when_no_pair_beats_the_second():
    plan = Sequences({9: 1, 8: 1, 4: 2, 3: 1}, 17)
    assert plan.partner(9) == 8
    assert Sequences({9: 1, 5: 1, 4: 2, 3: 1}, 17).partner(9) is None


def test_paths_match_all_labellings():
    pick = np.random.default_rng(2)
    text = np.array([0, 0, 0, 0, 1, 2, 2])
    scores = pick.normal(0, 3, (7, 3)).astype(np.float32)
    labels = best_path(scores.copy(), text, 2.0)
    value = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - 2.0 * sum(
        a != b for i, (a, b) in enumerate(zip(path, path[1:])) if text[i] == text[i + 1])
    assert value(labels) == pytest.approx(max(map(value, product(range(3), repeat=7))), abs=1e-4)


def test_many_languages_keep_their_numbers():
    scores = np.zeros((5, 200), dtype=np.float32)
    scores[:, 150] = 9
    assert best_path(scores, np.array([0, 0, 0, 1, 1]), 12.0).tolist() == [150] * 5


def spots_by_hand(text: str) -> int:
    words = text.split()
    found = set()
    for i, word in enumerate(words):
        content = [w for w in words[i + 1:] if w not in ANCHORS]
        if word in ANCHORS and len(content) >= 3:
            found.add((word, *content[:3]))
    return len(found) or 1


def test_spots_follow_common_words(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["the", "a", "of", "red", "fox", "sees", "grey", "owls"], k=pick.randrange(40))) for _ in range(60)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(F.size(spots(F.col("text")))).collect()
    assert [r[0] for r in got] == [spots_by_hand(t) for t in texts]


def test_long_runs_of_common_words_take_linear_time(spark):
    run = F.concat(F.repeat(F.lit("the a "), 170_000), F.lit("red fox sees"))
    assert spark.range(1).select(F.size(spots(run)).alias("n")).first()["n"] == 2


def test_adverts_and_comments_inside_an_article_go(spark):
    comments = "".join(f"<div class='comment'><p>Reader {i} has a lot to say about this and that, at length and often.</p></div>" for i in range(6))
    page = f"<body><article><p>First words.</p><div class='ad'>Buy now</div><p>Last words.</p><section class='comments'>{comments}</section></article></body>"
    rows = [(1, "u", page), (1, "u", page), (2, None, "<div class='widget'><p>All there is.</p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["All there is.", *["First words.\nLast words."] * 2]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_documents_stay_where_none_says_its_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
