"""The daily load of a whole site, fed by a stream of fetched pages.

Each micro-batch adds its pages to a table of arrived pages, with the batch's
number in every row; a batch that is replayed after a stop is already there and
adds nothing.  Once the stream has read what there is, the newest fetch of each
url goes through the gates and the steps of the daily run, which feed games,
team lines, player lines and people.  Each of these steps adds only keys that its
table lacks, so a load that stopped anywhere ends the same when it is run again,
however the pages were spread over batches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.relational import anti_join_new_rows
from statloom.plans import ingest
from statloom.plans.site import daily_run_in
from statloom.session import new_run_folder
from statloom.sources.pages import latest_page_per_url
from statloom.sources.store import TableStore
from statloom.sources.tables import STAGING_OF, read_table, schema_of

ARRIVED = "arrived_pages"
KEYS = {"games": "game_id", "team_boxscores": "_id", "player_boxscores": "_id", "players": "player_id"}


def arrived_pages(store: TableStore) -> DataFrame:
    return store.read_or_empty(ARRIVED, schema_of("league_pages").add("batch", "long"))


def add_pages(store: TableStore, batch: DataFrame, number: int) -> None:
    """Keep the pages of micro-batch ``number`` unless an earlier try has."""
    if arrived_pages(store).where(F.col("batch") == number).isEmpty():
        store.append(ARRIVED, batch.withColumn("batch", F.lit(number).cast("long")))


def finish_promotion(store: TableStore) -> None:
    """Empty staging tables that a stopped load left filled; their rows go into history unless they are there."""
    if not all(store.read(staging).isEmpty() for staging in STAGING_OF.values()):
        ingest.promote_staging_lines_in(store)
        ingest.promote_staging_games_in(store)


def run_site_stream(source: str, store: TableStore, checkpoint: str, as_of: dt.date, files_per_batch: int = 100) -> None:
    """Read every page file now in ``source`` as a stream, then load what the pages add.

    A further run with the same ``store`` and ``checkpoint`` reads only new files, and finishes a load that stopped.
    """
    stream = (store.spark.readStream.schema(schema_of("league_pages"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    query = (stream.writeStream.foreachBatch(lambda batch, number: add_pages(store, batch, number))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    daily_run_in(store, latest_page_per_url(arrived_pages(store)), as_of)
    finish_promotion(store)


def added_rows(store: TableStore, before: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, date, pts`` of the rows that ``store`` has and the tables of ``before`` lack."""
    dates = store.read("games").groupBy("game_id").agg(F.max("date").alias("date"))
    added = []
    for table, key in KEYS.items():
        rows = anti_join_new_rows(store.read(table), before[table], key)
        if table == "games":
            values = rows.select(F.col(key), "date", (F.col("away_team_pts") + F.col("home_team_pts")).alias("pts"))
        elif table == "players":
            values = rows.select(F.col(key), F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("pts"))
        else:
            values = rows.join(dates, "game_id", "left").select(F.col(key), "date", "pts")
        added.append(values.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "date", "pts"))
    return reduce(DataFrame.unionByName, added)


def site_ingest_stream(spark: SparkSession, folder: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """The rows that the pages of a folder, read as a stream, add to its tables."""
    store = ingest.run_store(spark, folder, "site-stream")
    for table, staging in STAGING_OF.items():
        store.empty(staging, store.read(table))
    # The pattern lets the table be one file or a folder of files.
    run_site_stream(f"{folder}/league_pages.parquet*", store, new_run_folder(spark, "site-checkpoint"), as_of)
    return added_rows(store, {table: read_table(spark, folder, table) for table in KEYS})
