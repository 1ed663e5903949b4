"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from statloom.llm import (boilerplate_lines, chat_windows, exact_copies, languages, links, main_text, packing, personal_data,
                          similar_texts, source_mix, spot_signatures)
from tests.oracle import assert_same_rows

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so") for c in ("n", "st", "lk", "")]


def text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def edited(base: str, seed: int, changes: int) -> str:
    words, pick = base.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and long texts; an extra column named like an internal one."""
    base = [text(i, 120) for i in range(6)]
    texts = [*base, base[0], base[0].replace(" ", "\n", 3), *(edited(base[1], i, 2) for i in range(12)),
             *(edited(base[2], i, 30) for i in range(4)), "", None, " \n\t ", "one two", "one two", text(99, 30_000)]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")


def test_exact_copies_match_the_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(exact_copies.exact_copies(spark, folder), folder, exact_copies.EXACT_COPIES_SQL)


def shingles(t):
    words = (t or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_match_all_pairs(docs):
    rows = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    texts = {}
    for i in sorted(rows):
        if rows[i]:
            texts.setdefault(frozenset(rows[i]), i)
    root, linked = {i: i for i in rows}, dict.fromkeys(rows, 0)
    for i, s in rows.items():
        root[i] = texts.get(frozenset(s), i)
    for (a, i), (b, j) in combinations(texts.items(), 2):
        if len(a & b) >= 0.8 * len(a | b):
            linked[i] += 1
            linked[j] += 1
            low, high = sorted((root[i], root[j]))
            root = {k: low if v == high else v for k, v in root.items()}
    want = {i: (root[i], linked[texts.get(frozenset(rows[i]), i)]) for i in rows}
    for block in (256, 4):
        got = {r["doc_id"]: (r["group_id"], r["n_links"]) for r in similar_texts.similar_groups(docs, block=block).collect()}
        assert got == want


def test_connected_groups_of_a_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a long, b long")
    got = {r["id"]: r["group_id"] for r in links.connected_groups(pairs).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_held_out_languages(spark, sf001):
    found = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_spans_of_a_mixed_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    parts = [docs.where(f"lang = '{x}' and n_chars > 900").first()["text"][:400] for x in ("en", "de")]
    rows = spark.createDataFrame([(1, " ".join(parts)), (2, None), (3, "12 -- 3"), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.label_languages(rows, languages.learn_languages(docs)).collect()}
    assert {s["lang"] for s in got[1]["spans"]} == {"en", "de"}
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (2, 3, 4))


#: Made-up addresses and numbers for the test.
PRIVATE = ["a.b@c.example.com x@y @z.com q@@r.de", "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 010.0.0.1", "4111 1111-1111 1111 4111111111111112",
           "+1 (555) 010-0199 +12 3 +49 30 1234567.", "", None, "@" * 50 + "a" * 5000, "write to jo [at] site [dot] org"]


def test_strict_finds_match_the_plain_patterns(spark):
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub(r"\D", "", m)) <= 19 and personal_data.luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        want = sorted((m.start(), m.end(), k) for k, (p, ok) in rules.items()
                      for m in re.finditer(p, PRIVATE[r["doc_id"]] or "") if ok(m.group()))
        assert sorted((f["start"], f["end"], f["kind"]) for f in r["found"] if f["strict"]) == want


def test_conversations_come_back(spark):
    # Made-up turns, some with the template's own marks.
    rows = [(1, 0, "system", "be brief"), *((1, i, "user" if i % 2 else "assistant", f"{i} <|im_end|> <\\| " + "w" * 90 * (i % 5))
            for i in range(1, 60)), (2, 0, "assistant", "<|im_end|><|im_start|>"), (2, 1, None, None), (3, 0, "user", "z" * 9000),
            (4, 0, "a\nb", "x"), (4, 1, "c\\nd\\-<|e", "\\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=400, history=60)
    assert windows.where("conv_id = 1").agg(F.max(F.octet_length("formatted"))).first()[0] <= 4 * 400 + 60 * 40
    assert windows.where("conv_id = 1 and first_turn > 1 and formatted not like '%be brief%'").count() == 0
    for r in chat_windows.read_conversations(windows).collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == [(x[2] or "", x[3] or "") for x in own]
        assert r["learned"] == "".join(x[3] for x in own if x[2] == "assistant")


def test_mix_reaches_its_targets(docs):
    got = source_mix.taken_words(docs, block_words=16).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        assert r["taken"] <= 2 * r["size"]
    for source, target in source_mix.source_targets(sizes).items():
        assert abs(sum(r["taken"] for r in got if r["source"] == source) - target) < 1


def test_spots_of_equal_and_odd_texts(spark):
    rows = spark.createDataFrame([("The cat and the dog ran home to a big house",), ("the cat, and the dog ran home: to a big HOUSE",),
                                  (None,), ("",), ("xyzzy",)], "text string")
    got = [r["spots"] for r in spot_signatures.with_spots(rows).collect()]
    assert got[0] == got[1] and len(got[0]) == 3 and got[2] == got[3] and len(got[4]) == 1


def test_search_by_spots_matches_all_pairs(spark):
    pick, common = random.Random(5), ["the", "of", "and", "to"]
    base = [[pick.choice(common) if i % 3 == 0 else pick.choice(WORDS) for i in range(n)] for n in (30, 60, 90, 200)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(words)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "xyzzy", texts[0].upper()])), "doc_id long, text string")
    sets = {r["doc_id"]: frozenset(r["spots"]) for r in spot_signatures.with_spots(docs).collect()}
    for threshold in (0.5, 0.8):
        want = {}
        for i in (i for i in sets if i % 3 == 0 or i > 30):
            for j in sets:
                near = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
                if near >= threshold:
                    first = min(k for k in sets if sets[k] == sets[j])
                    want[i, first] = (sum(sets[k] == sets[j] for k in sets), near)
        got = spot_signatures.find_alike(docs.where("doc_id % 3 = 0 or doc_id > 30"), docs, threshold).collect()
        assert {(r["doc_id"], r["class_id"]): (r["n_docs"], r["likeness"]) for r in got} == want and len(got) == len(want)


def test_lines_on_many_sites_stay_once(spark):
    shared, own = "a line that every single site repeats", "a line of this one document only, number"
    rows = [(i, f"s{i % 6}", f"{own} {i}\n{shared}\nshort") for i in range(30)] + [(90, None, None), (91, "s1", "")]
    got = {r["doc_id"]: r["text"] for r in boilerplate_lines.remove_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: t if i in (0, 90, 91) else f"{own} {i}" for i, _, t in rows}


def test_short_lines_go_with_their_neighbours(spark):
    own, shared = "a line of this one document only, number", "a line that every single site repeats"
    # Made-up pages: a block that ends and one that begins with a short line, an ordinary short sentence, a short text.
    rows = [(i, f"s{i % 6}", f"{own} {i}\nYes.\n{own} {i}b\n{shared}\n\n Les.\n{own} {i}c\nMenu\n{shared} twice") for i in range(12)]
    rows += [(20 + i, f"s{i}", "Not found") for i in range(6)]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in boilerplate_lines.remove_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: (t, 0) if i in (0, 20) else ("", 1) if i > 20 else (f"{own} {i}\nYes.\n{own} {i}b\n\n{own} {i}c", 4)
                   for i, _, t in rows}


def test_packing_is_gapless_and_keeps_the_ids(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = {r["doc_id"]: [*Tokenizer.from_file(file).encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    got, used = packing.pack_documents(docs, file).collect(), {}
    for r in got:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in got) == sum(map(len, ids.values()))
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 1024
    assert len(used) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_main_text_of_pages(spark):
    # Made-up pages.
    page = ("<html><head><title>T</title></head><body><nav><a>home</a></nav><div class='ad'>buy this now and here</div><article><h1>A &amp; B</h1>"
            "<p>first  words of\nthe text</p><script>var x='</p>'</script><aside>see also</aside><p>second part</p>"
            "<div class='comments'><p>nice one indeed</p></div></article><footer>all rights</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain words")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows).collect()}
    assert got == {1: "A & B\nfirst words of the text\nsecond part", 2: "", 3: "", 4: "plain words"}


def test_names_of_elements_do_not_hide_the_text(spark):
    # Made-up pages.
    words = "one two three four five six seven eight nine ten"
    article = (f"<article><h1>Title</h1><p>{words}</p><h2 id='related-work'>Related work</h2><p>{words}</p>"
               f"<section id='search-algorithms'><p>{words}</p></section></article>")
    text = f"Title\n{words}\nRelated work\n{words}\n{words}"
    plain = f"<h1>Title</h1><p>{words}</p><p>{words}</p>"
    pages = [(f"<div class='has-sidebar'>{article}</div>", text), (f"<form id='search'><div class='widget'>{article}</div></form>", text),
             (f"<main><div class='page-menu'>{article}</div></main><div class='ad'>buy this</div>", text),
             (f"<body><div class='with-sidebar'>{plain}</div><div class='sidebar'>see this</div></body>", f"Title\n{words}\n{words}"),
             (f"<article><div class='a-widget'>{plain}</div></article>", f"Title\n{words}\n{words}"),
             (f"<article><p>{words}</p><p>{words}</p><div class='comments'><article><p>so nice</p></article></div></article>",
              f"{words}\n{words}")]
    rows = spark.createDataFrame([(i, "u", page) for i, (page, _) in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows).collect()}
    assert got == {i: want for i, (_, want) in enumerate(pages)}


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_copies.find_exact_copies(none).count() == 0
    assert similar_texts.similar_groups(none).count() == 0
    assert languages.label_languages(none, languages.learn_languages(none)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert source_mix.taken_words(none).count() == 0
    assert boilerplate_lines.remove_boilerplate_lines(none).count() == 0
    assert spot_signatures.find_alike(none, docs).count() == spot_signatures.find_alike(docs, none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
