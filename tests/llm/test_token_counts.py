"""Token counts against the tokenizer libraries, and what is remembered of them."""

import os

import pytest
from pyspark.sql import functions as F

from statloom.llm.token_counts import count_tokens
from statloom.llm.tokens import encoder
from statloom.session import new_run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up for the test: odd white space, a special token's string, other scripts, emojis and long runs.
TEXTS = ["", "hello world", "hello <|endoftext|> world<|endoftext|>", "  two\t\ttabs \n\n x\r\n", "It's 12345 o'clock, isn't it?",
         "Größe 城市 שלום \U0001f600\U0001f468‍\U0001f469", "\x00\x1c\x85 　end", "a" * 50_000, " " * 300_000 + "x",
         "<|im_start|> <s> </s> [UNK]", "word " * 100_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    from tokenizers import Tokenizer

    plain, encode = Tokenizer.from_file(os.path.join(FOLDER, name)), encoder(os.path.join(FOLDER, name))
    for text in TEXTS:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_counts_are_remembered(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(99, None, "x"), (None, "hello world", "x"), (1, "hello world", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        file, cache = os.path.join(FOLDER, name), new_run_folder(spark, "counts")
        want = sorted((-1 if i is None else i, len((t or "").encode()), len(encoder(file)(t or ""))) for i, t, _ in rows)

        def counts(docs):
            return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, file, cache).collect())

        assert counts(docs.limit(0)) == []
        assert counts(docs.where("doc_id < 3")) == [w for w in want if 0 <= w[0] < 3]
        held = spark.read.parquet(cache)
        assert held.select("digest").distinct().count() == 3
        assert counts(docs) == want
        assert spark.read.parquet(cache).select("digest").distinct().count() == len(TEXTS)
        # What is stored is used: with every stored count raised by one, so are the results.
        raised = new_run_folder(spark, "counts")
        spark.read.parquet(cache).withColumn("n_tokens", F.col("n_tokens") + 1).write.parquet(raised)
        got = count_tokens(docs, file, raised)
        assert sorted(r["n_tokens"] for r in got.collect()) == sorted(n + 1 for *_, n in want)
