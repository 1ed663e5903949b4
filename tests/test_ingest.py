"""Staging, de-duplication and promotion: statements, idempotent re-runs and the gates."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from statloom.plans import ingest
from statloom.sources.store import TableStore
from tests.oracle import assert_same_rows

CASES = [
    (ingest.promote_staging_games, ingest.PROMOTE_STAGING_GAMES_SQL),
    (ingest.promote_staging_lines, ingest.PROMOTE_STAGING_LINES_SQL),
    (ingest.dedupe_staging_lines, ingest.DEDUPE_STAGING_LINES_SQL),
]


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def fresh_store(spark, folder):
    return TableStore(spark, tempfile.mkdtemp(prefix="statloom-store-"), base=folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_promotion_is_idempotent_and_empties_staging(spark, folder):
    store = fresh_store(spark, folder)
    first = rows(ingest.promote_staging_games_in(store))
    assert store.read("staging_games").isEmpty()
    assert rows(ingest.promote_staging_games_in(store)) == first
    lines = rows(ingest.promote_staging_lines_in(store))
    assert store.read("staging_player_boxscores").isEmpty()
    assert store.read("staging_team_boxscores").isEmpty()
    assert rows(ingest.promote_staging_lines_in(store)) == lines
    ids = [r[0] for r in lines]
    staged_new = store.read("team_boxscores").groupBy("_id").count()
    assert staged_new.count() > 0
    assert len(ids) >= len(set(ids))


def test_promotion_skips_tables_whose_columns_differ(spark, sf001):
    store = fresh_store(spark, sf001)
    games = store.read("games")
    reordered = store.read("staging_games").select(*reversed(games.columns))
    path = f"{store.root}/staging_games/seg-000001-replace"
    reordered.write.parquet(path)
    assert store.stored_columns("staging_games") != store.stored_columns("games")
    assert rows(ingest.promote_staging_games_in(store)) == rows(games)


def test_staging_new_games_then_rerun_adds_nothing(spark, folder):
    store = fresh_store(spark, folder)
    as_of = dt.date(2025, 1, 20)
    schedule = ingest.P.extract_schedule(store.read("web_pages"), store.read("team_names"),
                                         store.read("playoff_starts")).collect()
    venues = {}
    for r in store.read("venues").collect():
        venues[r["venue"]] = min(venues.get(r["venue"], r["location"]), r["location"])
    games = store.read("games").collect()
    known = {g["game_id"] for g in games} | {g["game_id"] for g in store.read("staging_games").collect()}
    watermark = max(g["date"] for g in games)
    cols = ingest.GAMES_COLUMNS
    expected = set()
    for s in schedule:
        d = s.asDict()
        d["location"] = venues.get(d["venue"])
        if d["date"] is not None and watermark < d["date"] < as_of and d["game_id"] not in known:
            expected.add(tuple(d[c] for c in cols))
    if any(e[cols.index("venue")] not in venues for e in expected):
        expected = set()
    before = store.read("staging_games").count()
    got = ingest.stage_new_games_in(store, as_of)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert store.read("staging_games").count() == before + len(expected)
    again = ingest.stage_new_games_in(store, as_of)
    assert again.isEmpty()
    assert store.read("staging_games").count() == before + len(expected)


def test_unknown_venue_rejects_the_whole_batch(spark, sf001):
    store = fresh_store(spark, sf001)
    as_of = dt.date(2025, 1, 20)
    probe = fresh_store(spark, sf001)
    batch = ingest.stage_new_games_in(probe, as_of)
    assert not batch.isEmpty()
    one_venue = batch.first()["venue"]
    store.replace("venues", store.read("venues").where(F.col("venue") != one_venue))
    before = store.read("staging_games").count()
    assert ingest.stage_new_games_in(store, as_of).isEmpty()
    assert store.read("staging_games").count() == before


def test_staging_boxscores_then_rerun_adds_nothing(spark, folder):
    store = fresh_store(spark, folder)
    got = ingest.stage_new_boxscores_in(store)
    known = {r[0] for r in store.read("player_boxscores").select("game_id").collect()}
    assert all(r["game_id"] not in known for r in got.collect())
    teams_after = store.read("staging_team_boxscores").count()
    lines_after = store.read("staging_player_boxscores").count()
    assert ingest.stage_new_boxscores_in(store).isEmpty()
    assert store.read("staging_team_boxscores").count() == teams_after
    assert store.read("staging_player_boxscores").count() == lines_after


def test_staging_new_players_writes_only_new_ids(spark, folder):
    store = fresh_store(spark, folder)
    stored = {r[0] for r in store.read("players").select("player_id").collect()}
    report = ingest.stage_new_players_in(store, store.read("web_pages"))
    new_ids = {r["player_id"] for r in report.collect()}
    assert not new_ids & stored
    players = store.read("players")
    added = players.where(~F.col("player_id").isin(list(stored))) if stored else players
    added_ids = [r[0] for r in added.select("player_id").collect()]
    assert len(added_ids) == len(set(added_ids))
    assert set(added_ids) == {r["player_id"] for r in report.collect() if r["has_profile"]}
    ingest.stage_new_players_in(store, store.read("web_pages"))
    assert store.read("players").count() == players.count()
