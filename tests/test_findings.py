"""Stored findings: predicate fields, narration, the feed, publication and documents."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from statloom.operators import narrate as N
from statloom.plans import documents, findings, reports
from statloom.sources.store import TableStore
from statloom.sources.tables import schema_of
from tests.oracle import assert_same_rows

FEED_SQL = """
with t as (select team_id, team_name from (select *, row_number() over (
             partition by team_id order by last_season desc, team_name) as rn from team_names) where rn = 1)
select _id, player_name, strftime(date, '%Y-%m-%d') as date, coalesce(t.team_name, 'Unknown Team') as team_name,
       game_type
from (select * from stat_firsts order by date desc, _id desc limit 3) f left join t using (team_id)
"""


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_predicate_fields(spark, folder):
    assert_same_rows(findings.finding_predicate_fields(spark, folder), folder,
                     findings.FINDING_PREDICATE_FIELDS_SQL)


def test_feed_matches_statement_apart_from_sentence(spark, folder):
    feed = findings.latest_firsts_feed(spark, folder)
    assert_same_rows(feed.drop("sentence"), folder, FEED_SQL)
    for r in feed.collect():
        assert r["player_name"] in r["sentence"]


def test_publish_replaces_the_whole_set_one_document_per_id(spark, sf001):
    docs = TableStore(spark, tempfile.mkdtemp(prefix="statloom-docs-"), fmt="json")
    feed = findings.latest_firsts_feed(spark, sf001)
    # An earlier document set with an id the current feed does not have.
    old = feed.limit(1).withColumn("_id", F.lit("gone_2000-01-01"))
    findings.publish_snapshot(old, docs)
    doubled = feed.unionByName(feed)
    got = findings.publish_snapshot(doubled, docs)
    ids = [r["_id"] for r in got.collect()]
    assert sorted(ids) == sorted(r["_id"] for r in feed.collect())
    assert "gone_2000-01-01" not in ids


def finding(spark, stats, game_type="Regular Season", name="Pat Doe"):
    # Made-up finding for the test.
    row = {"_id": "p_2025-01-19", "player_id": "p", "player_name": name, "date": None, "game_id": "g",
           "stats": [{"stat_name": s, "operator": o, "value": v} for s, o, v in stats],
           "game_type": game_type, "team_id": "AAA"}
    return spark.createDataFrame([row], schema_of("stat_firsts"))


def word(spark, stats, **kw):
    teams = spark.createDataFrame([("Old Name", "AAA", 1980, 1990), ("New Name", "AAA", 1991, 2025)],
                                  "team_name string, team_id string, first_season int, last_season int")
    return N.narrate_findings(finding(spark, stats, **kw), teams).first()["sentence"]


def test_sentence_names_the_line_the_person_and_the_game(spark):
    assert word(spark, [("pts", ">=", "25"), ("trb", ">=", "1"), ("tov", "<=", "0")]) == (
        "With 25+ points, 1+ rebound and no turnovers in a regular season game, Pat Doe did what no other player had.")
    text = word(spark, [("height", ">=", "81"), ("team_id", "=", "AAA"), ("draft_round", "=", "0"), ("season", ">=", "2001"),
                        ("player_home_away", "=", "away"), ("fg_pct", ">=", "0.55"), ("mp", "<=", "30")], game_type="Playoffs")
    assert text == ("With 55%+ of field goals made and at most 30 minutes in a playoffs game, away from home, Pat Doe did what "
                    "no other player had: 81+ inches tall, on the New Name, never drafted. Counted since 2001.")


def test_sentence_without_numbers_or_name(spark):
    assert word(spark, [("triple_double", "=", "true"), ("age_at_time_of_game", "<=", "31")], name=None) == (
        "With a triple-double in a regular season game, this player did what no other player had: at most 31 years old.")
    assert word(spark, [("opp_team_id", "=", "ZZZ")]) == (
        "By playing in a regular season game, against ZZZ, Pat Doe did what no other player had.")


def test_win_rate_document(spark, folder):
    doc = documents.win_rate_chart_document(spark, folder).first()
    body = json.loads(doc["document"])
    assert (doc["id"], doc["chart_type"]) == ("win_rate_by_moon_phase", "table")
    assert set(body) == {"id", "title", "chartType", "data"}
    report = reports.win_rate_by_moon_phase(spark, folder).orderBy("team_id", "phase_order", "phase").collect()
    assert [(d["team_id"], d["phase"], d["wins"], d["losses"], d["games"]) for d in body["data"]] == \
        [(r["team_id"], r["phase"], r["wins"], r["losses"], r["games"]) for r in report]
    assert all(d["win_pct"] is None or round(d["win_pct"], 3) == d["win_pct"] for d in body["data"])


def test_tracker_document(spark, folder):
    body = json.loads(documents.tracker_records_document(spark, folder).first()["document"])
    tracker = reports.triple_double_tracker(spark, folder).collect()
    assert list(body) == ["TRACKER"]
    assert len(body["TRACKER"]) == len(tracker)
    for rec, row in zip(body["TRACKER"], tracker):
        assert list(rec) == ["SEASON", "TRIPLE_DOUBLE_COUNT", "MAX_GAME_DATE", "PLAYER_ID", "NAME"]
        assert rec["MAX_GAME_DATE"] == row["max_game_date"].isoformat()


def test_tracker_document_keeps_null_fields(spark):
    empty_name = spark.createDataFrame([(2025, 1, None, "p", None)],
                                       "season int, triple_double_count bigint, max_game_date date, "
                                       "player_id string, name string")
    doc = documents.records_document(empty_name, "TRACKER", ["season"],
                                     [("SEASON", F.col("season")), ("NAME", F.col("name"))]).first()
    assert json.loads(doc["document"]) == {"TRACKER": [{"SEASON": 2025, "NAME": None}]}
