"""Jobs over stored findings: reading their predicates, wording them, the public
feed of the newest ones, publishing that feed, and merging in new findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.columns import predicate_field
from statloom.operators import narrate as N
from statloom.operators.relational import top_k
from statloom.plans.firsts import upsert_findings
from statloom.sources.store import TableStore
from statloom.sources.tables import read_table
from statloom.session import new_run_folder

FEED_SIZE = 3
UNKNOWN_TEAM = "Unknown Team"
FEED_COLUMNS = ["_id", "player_name", "date", "team_name", "game_type", "sentence"]
FEED_DDL = ("_id string, player_name string, date string, team_name string, game_type string, "
            "sentence string")


def predicate_fields(findings: DataFrame) -> DataFrame:
    """``_id``, the number of predicates, and the value and operator of named ones."""
    stats = F.col("stats")
    return findings.select(
        "_id", F.size(stats).cast("int").alias("n_stats"),
        predicate_field(stats, "pts", "value").alias("pts_value"),
        predicate_field(stats, "pts", "operator").alias("pts_operator"),
        predicate_field(stats, "season", "value").alias("season_value"))


def finding_predicate_fields(spark: SparkSession, folder: str) -> DataFrame:
    return predicate_fields(read_table(spark, folder, "stat_firsts"))


FINDING_PREDICATE_FIELDS_SQL = """
select _id, len(stats)::int as n_stats,
       list_filter(stats, lambda s: s.stat_name = 'pts')[1].value as pts_value,
       list_filter(stats, lambda s: s.stat_name = 'pts')[1].operator as pts_operator,
       list_filter(stats, lambda s: s.stat_name = 'season')[1].value as season_value
from stat_firsts
"""


def narrate_findings(spark: SparkSession, folder: str) -> DataFrame:
    """``_id, player_id, date, sentence``: every stored finding worded as a sentence."""
    findings = read_table(spark, folder, "stat_firsts")
    return N.narrate_findings(findings, read_table(spark, folder, "team_names"),
                              read_table(spark, folder, "players"), keep=("_id", "player_id", "date"))


def firsts_feed(findings: DataFrame, team_names: DataFrame, players: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` newest findings (ties: greater ``_id``) shaped for the public feed.

    The top ``n`` is taken first (a per-partition top-k and a merge), so only
    ``n`` rows are joined and worded.
    """
    newest = top_k(findings, [F.desc("date"), F.desc("_id")], n)
    names = N.team_name_lookup(team_names)
    worded = N.narrate_findings(newest, team_names, players,
                                keep=("_id", "player_name", "date", "team_id", "game_type"))
    return (worded.join(names, "team_id", "left")
                  .select("_id", "player_name", F.date_format("date", "yyyy-MM-dd").alias("date"),
                          F.coalesce("team_name", F.lit(UNKNOWN_TEAM)).alias("team_name"),
                          "game_type", "sentence"))


def latest_firsts_feed(spark: SparkSession, folder: str, n: int = FEED_SIZE) -> DataFrame:
    return firsts_feed(read_table(spark, folder, "stat_firsts"), read_table(spark, folder, "team_names"),
                       read_table(spark, folder, "players"), n)


def publish_snapshot(feed: DataFrame, documents: TableStore, name: str = "firsts_feed") -> DataFrame:
    """Replace the document set ``name`` with ``feed``, one JSON document per ``_id``.

    The first row per ``_id`` in feed order wins.  The set is replaced as a
    whole (a new committed version), so documents absent from the feed are
    gone for every reader.  Returns the documents read back.
    """
    ordered = feed.withColumn("__pos", F.monotonically_increasing_id())
    w = Window.partitionBy("_id").orderBy("__pos")
    once = ordered.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select(*FEED_COLUMNS)
    documents.replace(name, once)
    return documents.spark.read.schema(FEED_DDL).json(documents.paths(name)).select(*FEED_COLUMNS)


def publish_firsts_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current feed into a document set of this run."""
    docs = TableStore(spark, new_run_folder(spark, "published"), fmt="json")
    return publish_snapshot(latest_firsts_feed(spark, folder), docs)


def merge_findings(spark: SparkSession, folder: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the folder's stored findings, written as a new table of this run.

    New ids are inserted; a known id changes only name, game and predicates.
    Applying the same updates again leaves the table as it is.
    """
    store = TableStore(spark, new_run_folder(spark, "findings"), base=folder)
    store.replace("stat_firsts", upsert_findings(store.read("stat_firsts"), updates))
    return store.read("stat_firsts")
