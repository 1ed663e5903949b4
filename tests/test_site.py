"""Loads from a site's pages, against the stored tables that the pages were made from and a small made-up site."""

from __future__ import annotations

import datetime as dt
import html
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from statloom.plans import documents, ingest, site
from statloom.sources.store import TableStore
from statloom.sources.tables import STAGING_OF, read_table, schema_of

AS_OF = dt.date(2025, 1, 20)


def lookups(spark, folder):
    return [read_table(spark, folder, name) for name in site.LOOKUPS]


def rows(df):
    return sorted(map(repr, df.collect()))


def daily_store(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="statloom-site-"), base=folder)
    for table, staging in STAGING_OF.items():
        store.empty(staging, store.read(table))
    return store


def test_first_load_rebuilds_history_and_repeats_nothing(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="statloom-site-"))
    pages = site.site_pages(spark, sf001)
    games = site.first_load_in(store, pages, *lookups(spark, sf001), AS_OF).collect()
    loaded = {g["game_id"]: g for g in games}
    assert len(loaded) == len(games)
    stored = {g["game_id"]: g for g in read_table(spark, sf001, "games").collect()}
    same = [k for k in stored if k in loaded and all(
        loaded[k][c] == stored[k][c] for c in ("date", "season", "ot", "game_type"))]
    assert len(same) > 0.95 * len(stored)
    assert {g["game_type"] for g in games} >= {"Playoffs", "Regular Season"}
    lines = store.read("player_boxscores")
    assert {r[0] for r in lines.select("game_id").distinct().collect()} <= set(loaded) and not lines.isEmpty()
    before = {t: store.read(t).count() for t in ("games", "players", "player_boxscores", "team_boxscores")}
    site.first_load_in(store, pages, *lookups(spark, sf001), AS_OF)
    assert before == {t: store.read(t).count() for t in before}


def test_first_load_stores_nothing_with_an_unknown_venue(spark, sf0001):
    team_names, venues, starts = lookups(spark, sf0001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="statloom-site-"))
    assert site.first_load_in(store, site.site_pages(spark, sf0001), team_names, venues.limit(1), starts, AS_OF).isEmpty()
    assert not store.paths("players")


def test_daily_run_adds_the_new_games_once(spark, sf0001):
    store = daily_store(spark, sf0001)
    pages = site.site_pages(spark, sf0001)
    old = {t: store.read(t).count() for t in STAGING_OF}
    latest = store.read("games").agg(F.max("date")).first()[0]
    added = site.daily_run_in(store, pages, AS_OF)
    lines = added.collect()
    assert lines and all(latest < line["date"] < AS_OF for line in lines)
    assert store.read("player_boxscores").count() == old["player_boxscores"] + len(lines)
    assert {line["game_id"] for line in lines} <= {r[0] for r in store.read("games").select("game_id").collect()}
    assert all(store.read(staging).isEmpty() for staging in STAGING_OF.values())
    after = {t: rows(store.read(t)) for t in (*STAGING_OF, "players", "stat_firsts")}
    assert site.daily_run_in(store, pages, AS_OF).isEmpty()
    assert after == {t: rows(store.read(t)) for t in after}


def test_daily_run_writes_nothing_when_the_site_is_late_or_a_team_unknown(spark, sf0001):
    store = daily_store(spark, sf0001)
    pages = site.site_pages(spark, sf0001)
    before = {t: store.paths(t) for t in (*STAGING_OF, *STAGING_OF.values(), "players", "stat_firsts")}
    assert site.daily_run_in(store, pages, AS_OF + dt.timedelta(days=1)).isEmpty()
    store.replace("team_names", store.read("team_names").limit(1))
    assert site.daily_run_in(store, pages, AS_OF).isEmpty()
    assert before == {t: store.paths(t) for t in before}


def test_new_games_enter_an_empty_history(spark, sf0001):
    nothing = spark.createDataFrame([], schema_of("games"))
    schedule = ingest.extract_schedule(spark, sf0001)
    batch = ingest.new_games(schedule, read_table(spark, sf0001, "venues"), nothing, nothing, AS_OF)
    assert batch.select("game_id").distinct().count() == schedule.where(F.col("date") < AS_OF).select("game_id").distinct().count()


def test_audit_names_each_kind_of_difference(spark):
    columns = "game_id string, date date, away_team_pts int, home_team_pts int"
    day = dt.date(2025, 1, 2)
    listed = spark.createDataFrame([("a", day, 1, 2), ("b", day, 3, None), ("c", day, 5, 6), ("d", day, None, None)], columns)
    stored = spark.createDataFrame([("b", day, 3, 4), ("c", day, 5, 6), ("d", day, None, None), ("e", day, 7, 8)], columns)
    staged = spark.createDataFrame([("a",), ("a",)], "game_id string")
    got = {tuple(r) for r in site.history_issues(listed, stored, staged).collect()}
    assert got == {("a", day, "missing", 1, 2, None, None, True), ("b", day, "score differs", 3, None, 3, 4, False),
                   ("e", day, "unlisted", None, None, 7, 8, False)}


@pytest.mark.parametrize("flag,country", [(" US ", "United States"), ("ci", "Côte d'Ivoire"), ("zz", "Unknown"),
                                          (None, "Unknown")])
def test_birth_country(spark, flag, country):
    span = "" if flag is None else f'<span class="f-i f-x">{flag}</span>'
    html = f'<div id="meta"><p><strong>Born:</strong> {span}</p><p><strong>Draft:</strong> <a>Somewhere</a></p></div>'
    pages = spark.createDataFrame([(1, "/p/a.html", "profile", html), (2, "/p/b.html", "profile", "<p>no block</p>")],
                                  "page_id bigint, url string, kind string, html string")
    assert [tuple(r) for r in site.P.people_by_birth_country(pages).collect()] == [(country, 1, 1)]


def test_published_reports_hold_the_rows_of_each_report_in_order(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="statloom-reports-"), fmt="json")
    documents.publish_reports_in(store, spark, sf0001)
    published = {r["id"]: r for r in documents.publish_reports_in(store, spark, sf0001).collect()}
    assert set(published) == set(documents.site_reports())
    for name, report in documents.site_reports().items():
        job = report.job(spark, sf0001)
        records = [json.loads(r) for r in published[name]["records"]]
        assert len(records) == job.count() and all(list(r) == job.columns for r in records)
    totals = [json.loads(r)["group_total"] for r in published["prime_score_leaders"]["records"]]
    assert totals == sorted(totals, reverse=True)
    assert '"win_pct":0.500' in "".join(published["win_rate_by_moon_phase"]["records"])


def test_every_assigned_code_has_a_name_of_its_own(spark):
    names = site.P.country_names(spark)
    assert len(names) == len(set(names.values())) == 249 and not any("&" in n or n.startswith("U.S.") for n in names.values())
    assert names["kr"] == "Korea, Republic of" and names["um"] == "United States Minor Outlying Islands"


def test_character_references_are_read_once(spark):
    texts = ["O&#39;Neal", "a &amp;lt; b", "&eacute;&#xE9;&#233; &unheard; & co;", "&#0;&#x1F600;x", "plain", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(site.P.inner_text(F.col("t"))).collect()
    assert [r[0] for r in got] == [None if t is None else html.unescape(t) for t in texts]


def test_new_people_are_stored_on_a_day_without_games(spark, sf0001):
    store, pages = daily_store(spark, sf0001), site.site_pages(spark, sf0001)
    listed = site.P.with_profile(pages).select("player_id").distinct()
    store.replace("games", site.site_games(pages, *lookups(spark, sf0001), AS_OF).select(store.read("games").columns))
    known = listed.join(store.read("players"), "player_id").limit(5).select("player_id")
    store.replace("players", store.read("players").join(known, "player_id", "left_anti"))
    assert site.daily_run_in(store, pages, AS_OF).count() == 0
    assert known.join(store.read("players"), "player_id", "left_anti").isEmpty()


def test_games_up_to_a_stored_date_are_left_out(spark):
    game = ('<tr><th data-stat="date_game">{}</th><td data-stat="visitor_team_name">Ones</td><td data-stat="home_team_name">Twos</td>'
            '<td data-stat="arena_name">Hall</td></tr>')
    listed = "".join(map(game.format, ("Fri, Jan 17, 2025", "Sat, Jan 18, 2025", "Sun, Jan 19, 2025", "Mon, Jan 20, 2025")))
    pages = spark.createDataFrame([(1, "schedule.html", "schedule", dt.datetime(2025, 1, 20), f"<table><tbody>{listed}</tbody></table>")],
                                  schema_of("league_pages"))
    names = spark.createDataFrame([("Ones", "ONE", 1970, 2030), ("Twos", "TWO", 1970, 2030)], schema_of("team_names"))
    venues = spark.createDataFrame([("Hall", "Town")], schema_of("venues"))
    starts = spark.createDataFrame([], schema_of("playoff_starts"))
    games = site.site_games(pages, names, venues, starts, AS_OF, after=dt.date(2025, 1, 17)).where("known")
    assert sorted(r["game_id"] for r in games.collect()) == ["TWOONE20250118", "TWOONE20250119"]
