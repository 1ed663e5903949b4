"""Each stage from documents to packed sequences, on small made-up rows with nulls, repeats and clashing column names."""

import pytest

import corpus_pipeline as pipeline

ENGLISH = "the house of the dog is big and the cat is in it with that old friend of ours"
GERMAN = "der Hund und die Katze sind im Haus und das ist nicht mit dem Auto zu machen"
#: Names that the operators use themselves.
CLASHING = ["size", "taken", "target", "score", "spans", "lang_pred", "content", "group_id", "_line_doc", "piece", "length"]


@pytest.fixture(scope="module")
def docs(spark):
    shared = "this very line stands on every one of the sites"
    rows = [(1, ENGLISH, None, "a"), (2, None, "en", None), (3, "", "en", "b"), (4, " \n ", "en", "b"), (5, "12 -- 3", "en", "b"),
            *[(6, GERMAN, "de", "c")] * 3, (7, ENGLISH + " indeed", "en", "a"), (8, ENGLISH, "en", "b"),
            *((10 + i, f"{shared}\n{ENGLISH.replace('dog', 'x' * (i + 1))}", "en", f"s{i}") for i in range(6)),
            (20, shared, "en", "s9"), (21, " ".join(f"the word{i}" for i in range(20_000)), "en", "a")]
    frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    return frame.select("*", *(frame["doc_id"].alias(c) for c in CLASHING))


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs):
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").schema.names == docs.columns, name
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0, name


def test_documents_without_letters_go(spark, docs):
    assert ids(pipeline.keep_known_languages(spark, docs, "")) == [i for i in ids(docs) if i not in (2, 3, 4, 5)]


def test_lines_of_many_sites_go(spark, docs):
    got = {r["doc_id"]: r for r in pipeline.drop_boilerplate_lines(spark, docs, "").collect()}
    assert set(got) == set(ids(docs)) - {20}
    assert "every one" in got[10]["text"] and all("every one" not in got[i]["text"] for i in range(11, 16))
    assert got[2]["text"] is None and all(r["n_chars"] == len(r["text"]) for r in got.values() if r["text"] is not None)


def test_one_of_each_group_stays(spark, docs):
    got = ids(pipeline.keep_one_of_similar(spark, docs, ""))
    assert {1, 2, 3, 4, 5, 6, 20, 21} <= set(got) and not {7, 8} & set(got) and got.count(6) == 3


def test_mix_takes_whole_documents(spark, docs):
    got = ids(pipeline.mix_by_weight(spark, docs, ""))
    assert set(got) <= set(ids(docs)) - {2, 3, 4} and got.count(6) in (3, 6) and max(got.count(i) for i in set(got) - {6}) == 2


def test_packing_has_every_row(spark, docs):
    got = pipeline.pack_sequences(spark, docs, "")
    assert ids(got.where("piece = 0")) == ids(docs)
