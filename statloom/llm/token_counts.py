"""Token counts of documents, remembered by the digest of their texts."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.tokens import encoder
from statloom.session import materialize, new_run_folder

COUNTS = "digest binary, n_tokens long, tokenizer string"


def null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of a tokenizer file: counts hold for one version of it."""
    with open(tokenizer_file, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One row per text digest that the cache folder holds for a tokenizer version; none if there is no folder yet."""
    try:
        rows = spark.read.schema(COUNTS).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], COUNTS)
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str,
                 normalize: Callable[[Column], Column] = null_as_empty) -> DataFrame:
    """Number of tokens of each whole text: ``doc_id, n_bytes, n_tokens``, one row per input row.

    ``cache`` is a folder of Parquet files in shared storage that later runs can use, too.  Texts are looked up there
    by the digest of their normalized content and of the tokenizer file.  Of the texts that are missing, one document
    for each is encoded, and the counts are appended.  Runs at the same time may both add a count; they agree.
    ``normalize`` must not change a count: a tokenizer that ignores case can take ``lower``.  A null text is an empty one.

    The text of a document crosses the network only if it may have to be encoded.  Copies of one text are joined by
    ``doc_id`` and digest, so they are spread over many tasks.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    texts = docs.select("doc_id", normalize(F.col("text")).alias("text"), F.octet_length(null_as_empty(F.col("text"))).alias("n_bytes"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = materialize(texts.select("doc_id", "digest", F.col("n_bytes").cast("long").alias("n_bytes")), "text-digests")
    missing = (rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
               .join(stored_counts(spark, cache, version), "digest", "left_anti")
               .select(F.col("digest").alias("wanted"), F.col("first.doc_id").alias("id")))
    chosen = (texts.join(missing, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("wanted")), "left_semi")
              .select("digest", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [len(encode(t)) for t in batch["text"]],
                                "tokenizer": version})

    chosen.mapInPandas(count, COUNTS).write.mode("append").parquet(cache)
    return (rows.join(stored_counts(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens"))


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(docs, tokenizer_file, new_run_folder(spark, "token-counts"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
