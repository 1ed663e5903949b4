"""Loads from a whole site's pages: the first load, the daily run and the comparison with history.

The schedule names each game and links its box score, so box-score lines are
stored under the schedule's game id.  Only the newest fetch of a url counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.relational import anti_join_new_rows, best_per_key, flag_existing
from statloom.plans import ingest
from statloom.plans.firsts import DEFAULT_SEED, discover_and_store, seeded_search
from statloom.session import materialize, new_run_folder
from statloom.sources import pages as P
from statloom.sources.store import TableStore
from statloom.sources.tables import PLAYER_LINES_DDL, STAGING_OF, conform, read_table, schema_of

LOOKUPS = ("team_names", "venues", "playoff_starts")

#: Table of the games whose lines were searched for firsts.
SEARCHED = "searched_games"


def site_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_page_per_url(read_table(spark, folder, "league_pages"))


def site_games(pages: DataFrame, team_names: DataFrame, venues: DataFrame, playoff_starts: DataFrame,
               as_of: dt.date, after: dt.date | None = None) -> DataFrame:
    """The columns of ``games`` with ``box_link`` and ``known``, one row per scheduled game before ``as_of``.

    With ``after``, only games of later dates count.  Of a game's rows the page fetched last decides.  ``known``
    is false where a team name or the venue is missing from its lookup.
    """
    rows = P.scheduled_games(pages, team_names, playoff_starts).where(F.col("date") < F.lit(as_of))
    rows = rows if after is None else rows.where(F.col("date") > F.lit(after))
    games = best_per_key(rows, "game_id", [F.col("fetched_at"), F.col("page_id")])
    known = F.col("location").isNotNull() & ~F.array_contains(F.array("away_team_id", "home_team_id"), P.UNKNOWN)
    return (games.join(ingest.venue_locations(venues), "venue", "left")
            .select(*ingest.GAMES_COLUMNS, "box_link", known.alias("known")))


def linked_boxscores(pages: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score pages whose url ends with the link of one of ``games``, with that ``game_id``."""
    links = games.where("box_link is not null").select(
        "game_id", "box_link", F.substring_index("box_link", "/", -1).alias("file"))
    return (P.of_kind(pages, "boxscore").withColumn("file", F.substring_index("url", "/", -1))
            .join(links, "file").where(F.endswith("url", "box_link")))


def add_new(store: TableStore, table: str, rows: DataFrame, key: str) -> None:
    """Append the rows whose key ``table`` lacks."""
    store.append(table, anti_join_new_rows(rows, store.read_or_empty(table, schema_of(table)), key))


def first_load_in(store: TableStore, pages: DataFrame, team_names: DataFrame, venues: DataFrame,
                  playoff_starts: DataFrame, as_of: dt.date) -> DataFrame:
    """Fill an empty store with every season's games, the linked box scores and all people.

    Nothing is written if a game has an unknown team name or venue.  Games come last, and each table takes
    only new keys, so a load that stopped can be run again.  Returns the stored games.
    """
    games = materialize(site_games(pages, team_names, venues, playoff_starts, as_of), "site-games")
    if games.where("not known").isEmpty():
        boxes = linked_boxscores(pages, games)
        for table, extract in (("team_boxscores", P.extract_team_totals), ("player_boxscores", P.extract_player_lines)):
            lines = conform(extract(boxes, F.col("game_id")), table)
            add_new(store, table, best_per_key(lines, "_id", ingest.line_order()), "_id")
        newest = best_per_key(P.with_profile(pages), "player_id", [F.col("fetched_at"), F.col("page_id")])
        add_new(store, "players", P.extract_profiles(newest), "player_id")
        add_new(store, "games", games, "game_id")
    return store.read_or_empty("games", schema_of("games"))


def first_load(spark: SparkSession, folder: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """The games table of a new store filled from the site's pages."""
    lookups = [read_table(spark, folder, name) for name in LOOKUPS]
    return first_load_in(TableStore(spark, new_run_folder(spark, "first-load")), site_pages(spark, folder), *lookups,
                         as_of)


ADDED_DDL = PLAYER_LINES_DDL.replace("game_id string, ", "game_id string, date date, game_type string, ").replace(
    "player_id string, ", "player_id string, name string, ")
ADDED_COLUMNS = [column.split()[0] for column in ADDED_DDL.split(", ")]


def daily_run_in(store: TableStore, pages: DataFrame, as_of: dt.date, seed: int = DEFAULT_SEED) -> DataFrame:
    """One day's load from ``pages`` into ``store``; returns the player lines that it added to history.

    Nothing is written unless the site lists the day before ``as_of`` and every new game has known team names
    and a known venue.  Findings are searched before promotion, while new lines are not yet their own
    precedents.  Games are promoted last: after a stop the next run takes the same games again, and lines
    that are stored by then are left out by key.
    """
    spark = store.spark
    nothing = spark.createDataFrame([], ADDED_DDL)
    if not P.freshness_check(P.extract_daily_date(pages), as_of).first()["fresh"]:
        return nothing
    stored = store.read("games")
    latest = stored.agg(F.max("date").alias("latest")).first()["latest"]
    games = site_games(pages, *[store.read(name) for name in LOOKUPS], as_of, latest)
    games = materialize(anti_join_new_rows(games, stored, "game_id"), "new-games")
    if not games.where("not known").isEmpty():
        return nothing
    ingest.stage_new_players_in(store, pages)
    if games.isEmpty():
        return nothing

    boxes = linked_boxscores(pages, games)
    store.append("staging_games", games)
    store.append("staging_team_boxscores", P.extract_team_totals(boxes, F.col("game_id")))
    store.append("staging_player_boxscores", P.extract_player_lines(boxes, F.col("game_id")))
    ingest.dedupe_staging_in(store)
    # A run that stopped while it promoted lines has searched these games; now the lines would be their own precedents.
    searched = store.read_or_empty(SEARCHED, "game_id string")
    if not anti_join_new_rows(games, searched, "game_id").isEmpty():
        discover_and_store(store, seeded_search(seed))
        store.append(SEARCHED, games.select("game_id"))

    added = materialize(ingest.promotable(store.read("staging_player_boxscores"), store.read("player_boxscores"),
                                          "_id", ingest.line_order()), "added-lines")
    ingest.promote_staging_lines_in(store)
    ingest.promote_staging_games_in(store)
    return (added.join(games.select("game_id", "date", "game_type"), "game_id", "left")
            .join(store.read("players").select("player_id", "name"), "player_id", "left")
            .select(*ADDED_COLUMNS))


def daily_run(spark: SparkSession, folder: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """The daily load over a folder of tables, with empty staging tables to begin with."""
    store = ingest.run_store(spark, folder, "daily-run")
    for table, staging in STAGING_OF.items():
        store.empty(staging, store.read(table))
    return daily_run_in(store, site_pages(spark, folder), as_of)


def history_issues(site: DataFrame, stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Games that history lacks, that the site no longer lists, or whose points differ; see ``issue``."""
    sides = [games.select("game_id", F.struct("date", F.col("away_team_pts").alias("away"),
                                              F.col("home_team_pts").alias("home")).alias(name))
             for name, games in (("site", site), ("stored", stored))]
    both = sides[0].join(sides[1], "game_id", "full_outer")
    differ = ~(F.col("site.away").eqNullSafe(F.col("stored.away"))
               & F.col("site.home").eqNullSafe(F.col("stored.home")))
    issue = (F.when(F.col("stored").isNull(), "missing").when(F.col("site").isNull(), "unlisted")
             .when(differ, "score differs"))
    issues = both.withColumn("issue", issue).where("issue is not null")
    return (flag_existing(issues, staged, "game_id", "staged")
            .select("game_id", F.coalesce("site.date", "stored.date").alias("date"), "issue",
                    F.col("site.away").alias("site_away_pts"), F.col("site.home").alias("site_home_pts"),
                    F.col("stored.away").alias("stored_away_pts"), F.col("stored.home").alias("stored_home_pts"),
                    "staged"))


def audit_history_against_site(spark: SparkSession, folder: str,
                               as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Stored games compared with the site's schedules; a repeated stored game counts with its highest score."""
    site = site_games(site_pages(spark, folder), *[read_table(spark, folder, name) for name in LOOKUPS], as_of)
    stored = best_per_key(read_table(spark, folder, "games"), "game_id", ingest.game_order())
    return history_issues(site, stored, read_table(spark, folder, "staging_games"))


def add_unseen(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append the rows of which ``table`` has no identical copy, so that a repeated run adds nothing."""
    store.append(table, rows.subtract(store.read_or_empty(table, rows.schema).select(rows.columns)))


def repair_history_in(store: TableStore, pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Bring the stored games in line with the site's schedules; returns the new games, one row per scheduled game.

    Missing games are added, scores that the site shows replace stored ones, and games it no longer lists move to
    ``unlisted_games``, their lines to ``unlisted_team_boxscores`` and ``unlisted_player_boxscores``.  Replaced scores are
    kept in ``replaced_scores``.  Games without lines get those of their box score.  Nothing is written if a missing game
    has an unknown team name or venue.  Games are written last, so a run that stopped can be repeated.
    """
    site = materialize(site_games(pages, *[store.read(name) for name in LOOKUPS], as_of), "site-games")
    stored = materialize(best_per_key(store.read("games"), "game_id", ingest.game_order()), "stored-games")
    missing = anti_join_new_rows(site, stored, "game_id")
    if not missing.where("not known").isEmpty():
        return store.spark.createDataFrame([], schema_of("games"))

    scores = ("away_team_pts", "home_team_pts")
    both = stored.join(site.select("game_id", *[F.col(s).alias(f"site_{s}") for s in scores]), "game_id")
    shown = {s: F.coalesce(f"site_{s}", s) for s in scores}
    changed = both.where(" or ".join(f"not coalesce(site_{s}, {s}) <=> {s}" for s in scores))
    add_unseen(store, "replaced_scores", changed.select("game_id", *scores, F.lit(as_of).alias("replaced_on")))

    unlisted = anti_join_new_rows(store.read("games"), site, "game_id")
    any_unlisted = not unlisted.isEmpty()
    if any_unlisted:
        add_unseen(store, "unlisted_games", unlisted)
    for table, extract in (("team_boxscores", P.extract_team_totals), ("player_boxscores", P.extract_player_lines)):
        if any_unlisted:
            lines = store.read(table)
            add_unseen(store, f"unlisted_{table}", lines.join(unlisted.select("game_id").distinct(), "game_id", "left_semi"))
            store.replace(table, anti_join_new_rows(lines, unlisted, "game_id"))
        boxes = linked_boxscores(pages, anti_join_new_rows(site, store.read(table), "game_id"))
        found = conform(extract(boxes, F.col("game_id")), table)
        add_new(store, table, best_per_key(found, "_id", ingest.line_order()), "_id")
    store.replace("games", both.withColumns(shown).select(ingest.GAMES_COLUMNS).unionByName(missing.select(ingest.GAMES_COLUMNS)))
    return store.read("games")


def repair_history_from_site(spark: SparkSession, folder: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """The stored games of a folder after a repair from the site's pages."""
    return repair_history_in(ingest.run_store(spark, folder, "repair"), site_pages(spark, folder), as_of)


def players_by_birth_country(spark: SparkSession, folder: str) -> DataFrame:
    """People and drafted people per country of birth."""
    return P.people_by_birth_country(site_pages(spark, folder))
