"""The daily ingest cycle: pages to typed rows, staging, de-duplication and promotion.

Order of a day's run: check the source is fresh, extract the day's games,
box scores and new people, gate them (unknown venues or team names reject the
batch), append them to the staging tables, remove identical copies, run the
"first ever" discovery (it compares staging with history), then promote
staging into history and empty it.

Every write goes through ``TableStore``: a Spark job writes a new committed
segment, so a failed write leaves a table as it was, and staging is emptied
only after the promotion's write has committed.  Each step selects rows by
key against what is already stored, so running a step again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import relational as R
from statloom.sources import pages as P
from statloom.sources.store import TableStore
from statloom.sources.tables import GAMES_DDL, conform, read_table, schema_of
from statloom.session import materialize, new_run_folder

DEFAULT_AS_OF = dt.date(2025, 1, 20)

LINE_TABLES = {"player_boxscores": "staging_player_boxscores", "team_boxscores": "staging_team_boxscores"}


def run_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A store over ``folder``'s published tables whose writes go to a fresh run folder."""
    return TableStore(spark, new_run_folder(spark, label), base=folder)


# ---------------------------------------------------------------------------
# Page jobs
# ---------------------------------------------------------------------------

def web_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def latest_page_per_url(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_page_per_url(web_pages(spark, folder))


LATEST_PAGE_PER_URL_SQL = """
select page_id, url, kind, fetched_at, html from (
  select *, row_number() over (partition by url order by fetched_at desc, page_id desc) as rn from web_pages)
where rn = 1
"""


def extract_player_index(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_player_index(web_pages(spark, folder))


def extract_season_months(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_season_months(web_pages(spark, folder))


def extract_daily_date(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_daily_date(web_pages(spark, folder))


def extract_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_schedule(web_pages(spark, folder), read_table(spark, folder, "team_names"),
                              read_table(spark, folder, "playoff_starts"))


def extract_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_team_totals(web_pages(spark, folder))


def extract_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_player_lines(web_pages(spark, folder))


def extract_player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_profiles(web_pages(spark, folder))


def unmapped_team_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.unmapped_team_names(web_pages(spark, folder), read_table(spark, folder, "team_names"))


def freshness_gate(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Passes (``fresh``) only when the latest listed daily date is the day before ``as_of``."""
    return P.freshness_check(P.extract_daily_date(web_pages(spark, folder)), as_of)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def venue_locations(venues: DataFrame) -> DataFrame:
    """One location per venue (the smallest when a venue is listed twice)."""
    return venues.groupBy("venue").agg(F.min("location").alias("location"))


def new_games(schedule: DataFrame, venues: DataFrame, games: DataFrame, staged: DataFrame,
              as_of: dt.date) -> DataFrame:
    """Scheduled games dated before ``as_of`` and strictly after the latest stored date (any date
    if nothing is stored), whose key is in neither history nor staging; identical rows once."""
    watermark = games.agg(F.max("date").alias("__wm"))
    located = schedule.join(venue_locations(venues), "venue", "left")
    rows = conform(located, "games").distinct()
    known = games.select("game_id").unionByName(staged.select("game_id"))
    # The watermark is one row; broadcasting it keeps the schedule unshuffled.
    kept = (rows.join(F.broadcast(watermark), F.col("__wm").isNull() | (F.col("date") > F.col("__wm")), "inner").drop("__wm")
                .where(F.col("date") < F.lit(as_of)))
    return R.anti_join_new_rows(kept, known, "game_id")


def stage_new_games_in(store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append new games to ``staging_games`` unless a venue is unknown; returns what was appended."""
    spark = store.spark
    schedule = P.extract_schedule(store.read("web_pages"), store.read("team_names"), store.read("playoff_starts"))
    venues = store.read("venues")
    batch = new_games(schedule, venues, store.read("games"), store.read("staging_games"), as_of)
    batch = materialize(batch, "stage-games")
    unknown = batch.join(venues.select("venue").distinct(), "venue", "left_anti")
    if not unknown.isEmpty():
        return spark.createDataFrame([], schema_of("games"))
    store.append("staging_games", batch)
    return batch


def stage_new_games(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stage_new_games_in(run_store(spark, folder, "ingest"), as_of)


def stage_new_boxscores_in(store: TableStore) -> DataFrame:
    """Append team totals and player lines of unstored games to the staging twins.

    A page's url names its game, so pages of stored games are left out before any page is parsed.
    """
    pages = P.of_kind(store.read("web_pages"), "boxscore").withColumn("game_id", P.url_game_id(F.col("url")))
    appended = {}
    for table, extract in (("team_boxscores", P.extract_team_totals), ("player_boxscores", P.extract_player_lines)):
        staging = LINE_TABLES[table]
        stored = store.read(table).select("game_id").unionByName(store.read(staging).select("game_id"))
        fresh = R.anti_join_new_rows(pages.select("game_id").distinct(), stored, "game_id")
        lines = extract(pages.join(fresh, "game_id", "left_semi"))
        appended[table] = materialize(conform(lines, table).distinct(), "stage-" + table)
        store.append(staging, appended[table])
    return appended["player_boxscores"]


def stage_new_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    return stage_new_boxscores_in(run_store(spark, folder, "ingest"))


def stage_new_players_in(store: TableStore, pages: DataFrame) -> DataFrame:
    """Append profiles of people who are indexed but not stored; returns every new id with ``has_profile``.

    Of several fetches of a profile the newest one that holds the info block counts.
    """
    ids = P.extract_player_index(pages).select("player_id").distinct()
    profiles = P.with_profile(pages)
    known = profiles.select("player_id").distinct().withColumn("has_profile", F.lit(True))
    report = materialize(R.anti_join_new_rows(ids, store.read("players"), "player_id").join(known, "player_id", "left")
                         .select("player_id", F.coalesce("has_profile", F.lit(False)).alias("has_profile")),
                         "new-players")
    wanted = profiles.join(report, "player_id", "left_semi")
    store.append("players", P.extract_profiles(P.latest_page_per_url(wanted)).dropDuplicates(["player_id"]))
    return report


def stage_new_players(spark: SparkSession, folder: str) -> DataFrame:
    return stage_new_players_in(run_store(spark, folder, "ingest"), web_pages(spark, folder))


# ---------------------------------------------------------------------------
# De-duplication and promotion
# ---------------------------------------------------------------------------

STAGING_TABLES = ("staging_games", "staging_team_boxscores", "staging_player_boxscores")


def dedupe_staging_in(store: TableStore) -> DataFrame:
    """Rewrite the three staging tables without identical copies; returns the player lines."""
    for t in STAGING_TABLES:
        store.replace(t, R.drop_duplicate_rows(store.read(t)))
    return store.read("staging_player_boxscores")


def dedupe_staging_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_staging_in(run_store(spark, folder, "ingest"))


def promotable(staged: DataFrame, main: DataFrame, key: str, order: list) -> DataFrame:
    """Staged rows whose key is not in ``main``, one per key."""
    return R.best_per_key(R.anti_join_new_rows(staged, main, key), key, order)


def game_order() -> list:
    """Among staged copies of one game: the greatest total score, then the greatest venue."""
    return [F.col("home_team_pts") + F.col("away_team_pts"), F.col("venue")]


def line_order() -> list:
    """Among staged copies of one line: the greatest points (null lowest), then minutes."""
    return [F.col("pts"), F.col("mp")]


def promote_in(store: TableStore, main: str, staging: str, key: str, order: list) -> DataFrame:
    """Append staged rows with unseen keys to ``main``, then empty ``staging``.

    Skipped (nothing written) when the two tables' column names differ in
    name or order.  Returns the new ``main``.
    """
    if store.stored_columns(main) != store.stored_columns(staging):
        return store.read(main)
    m, s = store.read(main), store.read(staging)
    store.append(main, promotable(s, m, key, order))
    store.empty(staging, s)
    return store.read(main)


def promote_staging_games_in(store: TableStore) -> DataFrame:
    return promote_in(store, "games", "staging_games", "game_id", game_order())


def promote_staging_games(spark: SparkSession, folder: str) -> DataFrame:
    return promote_staging_games_in(run_store(spark, folder, "promote"))


def promote_staging_lines_in(store: TableStore) -> DataFrame:
    promote_in(store, "team_boxscores", "staging_team_boxscores", "_id", line_order())
    return promote_in(store, "player_boxscores", "staging_player_boxscores", "_id", line_order())


def promote_staging_lines(spark: SparkSession, folder: str) -> DataFrame:
    return promote_staging_lines_in(run_store(spark, folder, "promote"))


GAMES_COLUMNS = [f.split()[0] for f in GAMES_DDL.split(", ")]


# DuckDB statements of what the promotion and de-duplication jobs return,
# over views named like the tables.
_GAME_COLS = ", ".join(GAMES_COLUMNS)
PROMOTE_STAGING_GAMES_SQL = f"""
with s as (select distinct {_GAME_COLS} from staging_games where game_id not in (select game_id from games)),
b as (select * from (select *, row_number() over (
        partition by game_id order by home_team_pts + away_team_pts desc nulls last, venue desc nulls last,
        {", ".join(c + " desc nulls last" for c in GAMES_COLUMNS)}) as rn from s) where rn = 1)
select {_GAME_COLS} from games union all select {_GAME_COLS} from b
"""

_LINE_COLS = ("_id, game_id, team_id, player_id, mp, fg, fga, fg3, fg3a, ft, fta, orb, drb, trb, ast, stl, "
              "blk, tov, pf, pts")
PROMOTE_STAGING_LINES_SQL = f"""
with s as (select distinct {_LINE_COLS} from staging_player_boxscores
           where _id not in (select _id from player_boxscores)),
b as (select * from (select *, row_number() over (
        partition by _id order by pts desc nulls last, mp desc nulls last,
        {", ".join(c.strip() + " desc nulls last" for c in _LINE_COLS.split(","))}) as rn from s) where rn = 1)
select {_LINE_COLS} from player_boxscores union all select {_LINE_COLS} from b
"""

DEDUPE_STAGING_LINES_SQL = "select distinct * from staging_player_boxscores"
