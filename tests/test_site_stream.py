"""The site's load as a stream and the repair of history, against the batch load and the audit."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from statloom.plans import ingest, site
from statloom.sources.store import TableStore
from statloom.sources.tables import STAGING_OF, read_table
from statloom.streaming import site_pages

from tests.test_site import AS_OF, daily_store, rows

TABLES = [*STAGING_OF, *STAGING_OF.values(), "players", "stat_firsts"]


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose process ends after a number of writes."""

    writes_left = 10 ** 6

    def _write(self, name, df, mode):
        if not self.writes_left:
            raise Stopped
        self.writes_left -= 1
        super()._write(name, df, mode)


def test_a_stream_stopped_between_writes_ends_like_the_daily_run(spark, sf0001):
    batch = daily_store(spark, sf0001)
    site.daily_run_in(batch, site.site_pages(spark, sf0001), AS_OF)
    want = {t: rows(batch.read(t)) for t in TABLES}

    source, checkpoint = (tempfile.mkdtemp(prefix="statloom-stream-") for _ in range(2))
    read_table(spark, sf0001, "league_pages").repartition(3, F.rand(1)).write.mode("append").parquet(source)
    store = StoppingStore(spark, tempfile.mkdtemp(prefix="statloom-site-"), base=sf0001)
    for table, staging in STAGING_OF.items():
        store.empty(staging, store.read(table))
    stops = 0
    # Stops after three batches of pages, after player lines were promoted, and before staged games are emptied.
    for writes in (3, 12, 12, 10 ** 6):
        store.writes_left = writes
        try:
            site_pages.run_site_stream(source, store, checkpoint, AS_OF, files_per_batch=1)
        except Stopped:
            stops += 1
    assert stops == 3 and store.read(site_pages.ARRIVED).select("batch").distinct().count() == 3
    assert {t: rows(store.read(t)) for t in TABLES} == want


def test_the_stream_lists_what_it_added(spark, sf0001):
    got = site_pages.site_ingest_stream(spark, sf0001).collect()
    lines = {r["_id"]: r for r in site.daily_run(spark, sf0001).collect()}
    assert {r["row_key"]: (r["date"], r["pts"]) for r in got if r["table_name"] == "player_boxscores"} == {
        k: (r["date"], r["pts"]) for k, r in lines.items()}
    assert {r["row_key"] for r in got if r["table_name"] == "games"} >= {r["game_id"] for r in lines.values()}
    assert len({(r["table_name"], r["row_key"]) for r in got}) == len(got)
    assert site_pages.site_ingest_stream(spark, sf0001, AS_OF + dt.timedelta(days=1)).isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_after_a_repair_the_audit_finds_nothing(spark, sf0001, size):
    folder = sf0001.replace("sf0.001", size)
    store, pages = ingest.run_store(spark, folder, "repair"), site.site_pages(spark, folder)
    listed = site.site_games(pages, *[store.read(name) for name in site.LOOKUPS], AS_OF)
    before = {r["game_id"]: r for r in site.best_per_key(store.read("games"), "game_id", ingest.game_order()).collect()}
    got = {r["game_id"]: r for r in site.repair_history_in(store, pages, AS_OF).collect()}
    wanted = {r["game_id"]: r for r in listed.collect()}
    assert set(got) == set(wanted) and store.read("games").count() == len(got)
    for key, row in got.items():
        base = before.get(key, wanted[key]).asDict()
        scores = {s: wanted[key][s] for s in ("away_team_pts", "home_team_pts") if wanted[key][s] is not None}
        assert row.asDict() == {c: (base | scores)[c] for c in row.asDict()}
    assert site.history_issues(listed, store.read("games"), store.read("staging_games")).where("site_away_pts is not null and site_home_pts is not null").isEmpty()
    tables = ("games", "team_boxscores", "player_boxscores", "replaced_scores")
    after = {t: rows(store.read(t)) for t in tables}
    unlisted = set(before) - set(wanted)
    assert not unlisted or {r[0] for r in store.read("unlisted_games").select("game_id").collect()} == unlisted
    site.repair_history_in(store, pages, AS_OF)
    assert after == {t: rows(store.read(t)) for t in tables}


def test_no_repair_with_an_unknown_venue(spark, sf0001):
    store = daily_store(spark, sf0001)
    store.replace("venues", store.read("venues").limit(1))
    paths = store.paths("games")
    assert site.repair_history_in(store, site.site_pages(spark, sf0001), AS_OF).isEmpty() and store.paths("games") == paths
