"""The promotion of staged player lines, run as a restartable stream.

Staged lines arrive as files in a folder.  A Structured Streaming query reads
them in micro-batches and appends each batch's lines that history lacks to a
table of arrived lines.  ``current_lines`` joins history and the best arrived
row of every key (the greatest points, then minutes, as in the batch promotion).

So the table is the same however rows are spread over batches: a better row
that comes later replaces an earlier one, and a batch that is replayed after a
stop only adds copies of rows that are there.  The query's checkpoint records
which files each batch covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.relational import anti_join_new_rows, best_per_key
from statloom.plans.ingest import line_order
from statloom.sources.store import TableStore
from statloom.sources.tables import conform, schema_of

TARGET = "player_boxscores"
ARRIVED = "arrived_player_boxscores"


def add_batch(store: TableStore, batch: DataFrame) -> None:
    """Append the batch's best line per key, leaving out keys that history holds."""
    lines = anti_join_new_rows(conform(batch, TARGET), store.read(TARGET), "_id")
    store.append(ARRIVED, best_per_key(lines, "_id", line_order()))


def current_lines(store: TableStore) -> DataFrame:
    """History and the best arrived line of every other key."""
    arrived = store.read_or_empty(ARRIVED, schema_of(TARGET))
    return store.read(TARGET).unionByName(best_per_key(arrived, "_id", line_order()))


def run_line_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Consume every file now in ``source``, batch by batch, and return the current lines.

    Uses ``trigger(availableNow=True)``: the run processes what is there and
    stops; the next run (same ``checkpoint``) picks up only files added since.
    """
    stream = (spark.readStream.schema(schema_of(TARGET))
                   .option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source))
    query = (stream.writeStream
                   .foreachBatch(lambda batch, _: add_batch(store, batch))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    return current_lines(store)
