"""Next documents by descending id, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from statloom.llm.neighbours import with_guests, with_next


@pytest.mark.parametrize("ids", [[], [5], [3, 9], [*range(0, 900, 3), -7, 10 ** 15]])
def test_each_document_meets_the_next(spark, ids):
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in with_next(with_guests(docs, 16), ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert got == {i: f"t{down[(place + 1) % len(down)]}" for place, i in enumerate(down)}


def test_an_outlying_id_crowds_no_stretch(spark):
    docs = spark.range(1000).union(spark.createDataFrame([(10 ** 15,)], "id long")).select(F.col("id").alias("doc_id"))
    sizes = [r["count"] for r in with_guests(docs, 10).groupBy("stretch").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 150
