"""From raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.boilerplate_lines import remove_boilerplate_lines
from statloom.llm.languages import UNKNOWN, label_languages, learn_languages
from statloom.llm.packing import pack_documents
from statloom.llm.similar_texts import similar_groups
from statloom.llm.source_mix import taken_words
from statloom.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with at least half of their letters in one language; the others go.

    Where no document says its language, nothing can be learned and all stay.
    """
    model = learn_languages(docs)
    if model.empty:
        return docs
    names = {f"_column_{i}": c for i, c in enumerate(docs.columns)}
    renamed = docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(n) for n, c in names.items()))
    labels = label_languages(renamed, model, carried=tuple(names))
    return (labels.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
            .select(*(F.col(n).alias(c) for n, c in names.items())))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat across sites; those that held nothing else go."""
    cleaned = remove_boilerplate_lines(docs)
    left = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(left).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    Documents without words have no copies; rows that repeat a ``doc_id`` stay or go together.
    """
    copies = materialize(similar_groups(docs).where("doc_id <> group_id").select("doc_id"), "near-copies")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; one that is cut counts if half of it is taken.

    Documents without words are never taken.  Rows that repeat a ``doc_id`` share what the mix takes of them.
    """
    times = (taken_words(docs).where("size > 0").groupBy("doc_id")
             .agg(F.round(F.max("taken") / F.sum("size")).cast("int").alias("_times")))
    return (docs.join(times.where("_times > 0").hint("shuffle_hash"), "doc_id")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", keep_known_languages), ("line dedup", drop_boilerplate_lines),
          ("near copies", keep_one_of_similar), ("source mix", mix_by_weight), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
