"""Page extractors against an independent parse with the standard library's HTML parser."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from statloom.plans import ingest
from statloom.sources.tables import MEASURES
from tests import html_tree as H
from tests.oracle import assert_same_rows, normal

FOLDERS = ["sf001", "odd"]


def pages_of(spark, folder, kind):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/web_pages.parquet").where(f"kind = '{kind}'").collect()]


def same(df, expected_rows):
    got = Counter(tuple(normal(x) for x in r) for r in df.collect())
    want = Counter(tuple(normal(x) for x in r) for r in expected_rows)
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"


def body_rows(table: H.Node) -> list[H.Node]:
    body = table.find("tbody") or table
    return body.find_all("tr")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_player_index(spark, folder):
    expected = []
    for p in pages_of(spark, folder, "index"):
        table = H.parse(p["html"]).find("table", id="players")
        if table is None:
            continue
        pos = 0
        for tr in body_rows(table):
            if "thead" in tr.classes():
                continue
            th = next((c for c in tr.children if isinstance(c, H.Node) and c.tag == "th"
                       and "data-append-csv" in c.attrs), None)
            if th is None:
                continue
            expected.append((p["page_id"], pos, th.attrs["data-append-csv"]))
            pos += 1
    same(ingest.extract_player_index(spark, folder), expected)
    assert expected


def test_season_months(spark, folder):
    expected = []
    for p in pages_of(spark, folder, "season"):
        block = next((d for d in H.parse(p["html"]).find_all("div") if d.attrs.get("class") == "filter"), None)
        if block is None:
            continue
        texts = [H.clean(a.text()).lower() for a in block.find_all("a")]
        expected += [(p["page_id"], i, t) for i, t in enumerate(t for t in texts if t)]
    same(ingest.extract_season_months(spark, folder), expected)


def test_daily_date_and_freshness(spark, folder):
    expected = []
    for p in pages_of(spark, folder, "daily"):
        span = next((s for s in H.parse(p["html"]).find_all("span") if s.classes() == ["button2", "index"]), None)
        expected.append((p["page_id"], p["fetched_at"], H.listed_date(span.text()) if span else None))
    same(ingest.extract_daily_date(spark, folder), expected)
    latest = max((d for _, _, d in expected if d is not None), default=None)
    as_of = dt.date(2025, 1, 20)
    same(ingest.freshness_gate(spark, folder),
         [(as_of, latest, latest is not None and latest == as_of - dt.timedelta(days=1))])


def schedule_games(spark, folder):
    codes = {r["team_name"]: r["team_id"] for r in spark.read.parquet(f"{folder}/team_names.parquet").collect()}
    starts = {r["season"]: r["playoff_start"] for r in spark.read.parquet(f"{folder}/playoff_starts.parquet").collect()}
    games, names = [], []
    for p in pages_of(spark, folder, "schedule"):
        table = H.parse(p["html"]).find("table")
        if table is None:
            continue
        for tr in body_rows(table):
            if H.cell(tr, "date_game") is None:
                continue

            def text(stat):
                c = H.cell(tr, stat)
                return H.clean(c.text()) if c is not None else None

            date = H.listed_date(text("date_game"))
            away, home = text("visitor_team_name"), text("home_team_name")
            names += [away, home]
            a, h = codes.get(away, "Unknown"), codes.get(home, "Unknown")
            ot = text("overtimes")
            remarks = text("game_remarks")
            box = H.cell(tr, "box_score_text")
            season = None if date is None else date.year + (1 if date.month >= 7 else 0)
            game_id = None if date is None else h + a + date.strftime("%Y%m%d")
            games.append((p["page_id"], game_id, date, a, away, H.to_int(text("visitor_pts")), h, home,
                          H.to_int(text("home_pts")), "REG" if not ot else ot, text("arena_name"),
                          "Play-In" if remarks and "Play-In" in remarks else
                          "Playoffs" if date and season in starts and date >= starts[season] else "Regular Season",
                          season,
                          box is not None and box.find("a") is not None))
    return games, names, codes


def test_schedule(spark, folder):
    games, _, _ = schedule_games(spark, folder)
    same(ingest.extract_schedule(spark, folder), games)
    assert games


def test_unmapped_team_names(spark, folder):
    _, names, codes = schedule_games(spark, folder)
    same(ingest.unmapped_team_names(spark, folder), Counter(n for n in names if n not in codes).items())


def box_tables(page):
    tables = [t for t in H.parse(page["html"]).find_all("table")
              if re.fullmatch(r"box-(.*?)-game-basic", t.attrs.get("id", ""))]
    if len(tables) < 2:
        return []
    game_id = re.sub(r"\.html$", "", page["url"].split("/boxscores/", 1)[1])
    return [(game_id, "Away" if i == 0 else "Home", re.fullmatch(r"box-(.*?)-game-basic", t.attrs["id"]).group(1), t)
            for i, t in enumerate(tables)]


def test_team_totals(spark, folder):
    expected = []
    for p in pages_of(spark, folder, "boxscore"):
        for game_id, side, team, t in box_tables(p):
            row = t.find("tfoot").find("tr")

            def val(stat):
                c = H.cell(row, stat)
                return H.to_int(c.text()) if c is not None else None

            mp = val("mp")
            expected.append((f"{game_id}-{team}", game_id, team, side, None if mp is None else mp * 60,
                             *[val(m) for m in MEASURES]))
    same(ingest.extract_team_totals(spark, folder), expected)


def test_player_lines(spark, folder):
    expected = []
    for p in pages_of(spark, folder, "boxscore"):
        for game_id, _, team, t in box_tables(p):
            for tr in t.find("tbody").find_all("tr"):
                if "thead" in tr.classes():
                    continue
                th = next((c for c in tr.children if isinstance(c, H.Node) and c.tag == "th"
                           and "data-append-csv" in c.attrs), None)
                if th is None:
                    continue
                pid = th.attrs["data-append-csv"]
                mp_cell = H.cell(tr, "mp")
                mp = H.to_int(mp_cell.attrs.get("csk")) if mp_cell is not None else None
                mp = 0 if mp is None else mp
                vals = []
                for m in MEASURES:
                    c = H.cell(tr, m)
                    vals.append(H.to_int(c.text()) if c is not None else None)
                reason = H.cell(tr, "reason")
                if reason is not None:
                    if H.clean(reason.text()) == "Did Not Play":
                        mp, vals = 0, [0] * len(MEASURES)
                    else:
                        mp, vals = None, [None] * len(MEASURES)
                expected.append((p["page_id"], f"{game_id}-{team}-{pid}", game_id, team, pid, mp, *vals))
    same(ingest.extract_player_lines(spark, folder), expected)
    assert expected


def test_latest_page_per_url(spark, folder):
    assert_same_rows(ingest.latest_page_per_url(spark, folder), folder, ingest.LATEST_PAGE_PER_URL_SQL)
