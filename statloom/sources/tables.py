"""Table schemas of the statistics store and the reader for a folder of tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Reads
bind by column name to the declared schema, so a file with extra or reordered
columns still yields the documented shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MEASURES = ["fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb",
            "ast", "stl", "blk", "tov", "pf", "pts"]

GAMES_DDL = (
    "game_id string, date date, away_team_id string, away_team_name string, "
    "away_team_pts int, home_team_id string, home_team_name string, home_team_pts int, "
    "ot string, venue string, location string, game_type string, season int")

TEAM_LINES_DDL = (
    "_id string, game_id string, team_id string, home_away string, mp int, "
    + ", ".join(f"{m} int" for m in MEASURES))

PLAYER_LINES_DDL = (
    "_id string, game_id string, team_id string, player_id string, mp int, "
    + ", ".join(f"{m} int" for m in MEASURES))

PLAYERS_DDL = (
    "player_id string, name string, first_name string, other_name string, last_name string, "
    "name_suffix string, full_name string, full_first_name string, full_other_name string, "
    "full_last_name string, full_name_suffix string, height int, weight int, birth_date date, "
    "birth_city string, birth_state string, birth_country string, colleges array<string>, "
    "draft_team string, draft_round int, draft_pick int, draft_pick_overall int, "
    "draft_year int, dominant_hand string")

STATS_DDL = "array<struct<stat_name:string,operator:string,value:string>>"

PAGES_DDL = "page_id bigint, url string, kind string, fetched_at timestamp_ntz, html string"

DRAWN_DDL = "array<struct<stat_name:string,operator:string,step:string,relevance:int,zero_ok:boolean>>"

FINDINGS_DDL = (
    "_id string, player_id string, player_name string, date date, game_id string, "
    f"stats {STATS_DDL}, game_type string, team_id string")

SCHEMAS: dict[str, str] = {
    "games": GAMES_DDL,
    "staging_games": GAMES_DDL,
    "team_boxscores": TEAM_LINES_DDL,
    "staging_team_boxscores": TEAM_LINES_DDL,
    "player_boxscores": PLAYER_LINES_DDL,
    "staging_player_boxscores": PLAYER_LINES_DDL,
    "players": PLAYERS_DDL,
    "team_names": "team_name string, team_id string, first_season int, last_season int",
    "venues": "venue string, location string",
    "moon_phases": "date date, phase string",
    "stat_firsts": FINDINGS_DDL,
    "web_pages": PAGES_DDL,
    "league_pages": PAGES_DDL,
    "playoff_starts": "season bigint, playoff_start date",
    "search_draws": f"draw_no bigint, attributes {DRAWN_DDL}",
}

STAGING_OF = {
    "games": "staging_games",
    "team_boxscores": "staging_team_boxscores",
    "player_boxscores": "staging_player_boxscores",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of table ``name``, in order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` in the declared column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, name) if name in SCHEMAS else df
