"""Season, team and player reports over the statistics store.

Every job takes ``(spark, folder)`` and returns a DataFrame; the folder holds
one Parquet table per name.  The plans are plain DataFrame operations, so
filters and column selection reach the Parquet scans, aggregations combine
map-side before their shuffle, and joins to small lookups are broadcast only
after their size is checked.  Each job has a DuckDB statement of the same
result beside it (``*_SQL``), over views named like the tables, used by the
tests as an independent statement of what the job returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions import columns as C
from statloom.operators import relational as R
from statloom.plans.facts import facts_from_folder
from statloom.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 1, 20)

# The eight moon-phase labels in calendar order.
MOON_PHASES = ["New Moon", "Waxing Crescent", "First Quarter", "Waxing Gibbous",
               "Full Moon", "Waning Gibbous", "Last Quarter", "Waning Crescent"]

# The 25 primes below 100.
PRIMES_BELOW_100 = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71,
                    73, 79, 83, 89, 97]

# First names of the cohort leaderboard: an initial then 'J' (``CJ``), or dotted (``C.J.``).
COHORT_PATTERNS = ["_J", "_.J_"]

# Birth states of the cumulative-points report, with their column names.
STATE_COLUMNS = {"Ohio": "ohio", "Pennsylvania": "pennsylvania", "Michigan": "michigan"}

GAME_TYPE_COLUMNS = {"Regular Season": "regular_season", "Play-In": "play_in", "Playoffs": "playoffs"}


# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------

def lines_with_games(spark: SparkSession, folder: str, family: str, game_cols: Sequence[str],
                     line_cols: Sequence[str] | None = None) -> DataFrame:
    """Player lines of one family (``history`` or ``staging``) inner-joined to the
    games table of the same family by ``game_id``; a repeated game joins each match."""
    lines_t, games_t = (("player_boxscores", "games") if family == "history"
                        else ("staging_player_boxscores", "staging_games"))
    lines = read_table(spark, folder, lines_t)
    if line_cols is not None:
        lines = lines.select(*line_cols)
    games = read_table(spark, folder, games_t).select("game_id", *game_cols)
    return lines.join(games, "game_id", "inner")


def both_families(spark: SparkSession, folder: str, game_cols: Sequence[str],
                  line_cols: Sequence[str] | None = None) -> DataFrame:
    """History and staged lines with their games, ``UNION ALL`` with a ``staged`` flag."""
    return R.union_main_staging(lines_with_games(spark, folder, "history", game_cols, line_cols),
                                lines_with_games(spark, folder, "staging", game_cols, line_cols),
                                flag="staged")


def team_sides(games: DataFrame, keep: Sequence[str] = ("game_id", "date", "ot", "game_type", "season")) -> DataFrame:
    """Each game row as two team-versus-opponent rows (home first), in one scan."""
    return R.unpivot_sides(
        games, list(keep),
        [{"team_id": "home_team_id", "opponent_id": "away_team_id", "pts": "home_team_pts",
          "opp_pts": "away_team_pts"},
         {"team_id": "away_team_id", "opponent_id": "home_team_id", "pts": "away_team_pts",
          "opp_pts": "home_team_pts"}],
        ["home", "away"])


def decimal_share(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to 3 places as ``decimal(4,3)``; null for a zero divisor."""
    return C.exact_ratio(num, den, scale=3, precision=4)


# ---------------------------------------------------------------------------
# Player reports
# ---------------------------------------------------------------------------

def player_season_totals(spark: SparkSession, folder: str, left_out: DataFrame | None = None) -> DataFrame:
    """Per player and season: lines, lines played, summed points, rebounds and assists.

    Games in ``left_out``, such as those of ``boxscore_consistency_check``, don't count.
    """
    lines = both_families(spark, folder, ["season"], ["game_id", "player_id", "mp", "fga", "pts", "trb", "ast"])
    lines = without_games(lines, left_out)
    return lines.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("mp") > 0).cast("bigint").alias("played"),
        F.sum("pts").cast("bigint").alias("pts"),
        F.sum("trb").cast("bigint").alias("trb"),
        F.sum("ast").cast("bigint").alias("ast"),
        F.count("fga").alias("fga_lines"))


PLAYER_SEASON_TOTALS_SQL = """
with l as (
  select p.*, g.season from player_boxscores p join games g using (game_id)
  union all
  select p.*, g.season from staging_player_boxscores p join staging_games g using (game_id))
select player_id, season, count(*) as lines, count(*) filter (where mp > 0) as played,
       sum(pts) as pts, sum(trb) as trb, sum(ast) as ast, count(fga) as fga_lines
from l group by player_id, season
"""


def points_pivot_by_game_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's best single-game points per game type, one column per type."""
    lines = lines_with_games(spark, folder, "history", ["game_type"], ["game_id", "player_id", "pts"])
    return lines.groupBy("player_id").agg(*[
        F.max(F.when(F.col("game_type") == t, F.col("pts"))).cast("int").alias(c)
        for t, c in GAME_TYPE_COLUMNS.items()])


POINTS_PIVOT_BY_GAME_TYPE_SQL = """
select player_id,
       max(pts) filter (where game_type = 'Regular Season') as regular_season,
       max(pts) filter (where game_type = 'Play-In') as play_in,
       max(pts) filter (where game_type = 'Playoffs') as playoffs
from player_boxscores p join games g using (game_id) group by player_id
"""


def scoring_rank_within_team_season(spark: SparkSession, folder: str) -> DataFrame:
    """Players ranked by total points inside each team and season, with the team total."""
    lines = lines_with_games(spark, folder, "history", ["season"], ["game_id", "team_id", "player_id", "pts"])
    totals = lines.groupBy("team_id", "season", "player_id").agg(
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("pts"))
    w = Window.partitionBy("team_id", "season")
    ranked = totals.withColumn("team_pts", F.sum("pts").over(w).cast("bigint"))
    return R.rank_within_group(ranked, ["team_id", "season"], [F.desc("pts"), F.asc("player_id")]) \
        .select("team_id", "season", "player_id", "pts", "team_pts", F.col("rank").cast("int"))


SCORING_RANK_WITHIN_TEAM_SEASON_SQL = """
with t as (
  select team_id, season, player_id, coalesce(sum(pts), 0) as pts
  from player_boxscores p join games g using (game_id) group by all)
select team_id, season, player_id, pts, sum(pts) over (partition by team_id, season) as team_pts,
       row_number() over (partition by team_id, season order by pts desc, player_id) as rank
from t
"""


def running_career_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the player's career points up to and including its date."""
    lines = lines_with_games(spark, folder, "history", ["date"], ["_id", "game_id", "player_id", "pts"])
    return R.running_total(lines, ["player_id"], "date", "pts", "running") \
        .select("_id", "player_id", "date", "pts", F.col("running").cast("bigint"))


RUNNING_CAREER_POINTS_SQL = """
select _id, player_id, date, pts,
       sum(pts) over (partition by player_id order by date
                      range between unbounded preceding and current row) as running
from player_boxscores p join games g using (game_id)
"""


def team_share_of_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's share of its team's points in the game."""
    lines = read_table(spark, folder, "player_boxscores").select("_id", "game_id", "team_id", "pts")
    w = Window.partitionBy("game_id", "team_id")
    with_total = lines.withColumn("team_pts", F.sum("pts").over(w).cast("bigint"))
    return with_total.withColumn("share", decimal_share(F.col("pts"), F.col("team_pts")))


TEAM_SHARE_OF_POINTS_SQL = """
with t as (select _id, game_id, team_id, pts,
                  sum(pts) over (partition by game_id, team_id) as team_pts from player_boxscores)
select *, cast(round(cast(pts as decimal(20,4)) / nullif(team_pts, 0), 3) as decimal(4,3)) as share from t
"""


def latest_line_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's newest line over history and staging (ties: greater ``_id``, then staged)."""
    lines = both_families(spark, folder, ["date"], ["_id", "game_id", "player_id", "team_id", "pts"])
    # A max over an ordered struct combines map-side, so a busy player's lines
    # are reduced before the shuffle.
    best = lines.groupBy("player_id").agg(F.max(F.struct("date", "_id", "staged", "team_id", "pts")).alias("b"))
    return best.select("player_id", "b._id", "b.date", "b.team_id", "b.pts")


LATEST_LINE_PER_PLAYER_SQL = """
with l as (
  select p.*, g.date, false as staged from player_boxscores p join games g using (game_id)
  union all
  select p.*, g.date, true from staging_player_boxscores p join staging_games g using (game_id))
select player_id, _id, date, team_id, pts from (
  select *, row_number() over (partition by player_id order by date desc, _id desc, staged desc) as rn from l)
where rn = 1
"""


def top_single_game_scores(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest single-game point totals (ties: earlier date, then ``_id``)."""
    lines = lines_with_games(spark, folder, "history", ["date"], ["_id", "game_id", "player_id", "pts"])
    order = [F.desc("pts"), F.asc("date"), F.asc("_id")]
    top = R.top_k(lines.where(F.col("pts").isNotNull()), order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "_id", "player_id", "date", "pts")


TOP_SINGLE_GAME_SCORES_SQL = """
select row_number() over (order by pts desc, date, _id) as position, _id, player_id, date, pts
from player_boxscores p join games g using (game_id) where pts is not null
order by pts desc, date, _id limit 10
"""

DEFAULT_THRESHOLDS = (("pts", ">=", 40), ("ast", ">=", 10), ("tov", "<=", 3))


def lines_meeting_thresholds(spark: SparkSession, folder: str,
                             conditions: Sequence[tuple[str, str, object]] = DEFAULT_THRESHOLDS) -> DataFrame:
    """History lines meeting every ``(column, operator, value)``; nulls meet none."""
    return R.filter_conjunction(read_table(spark, folder, "player_boxscores"), conditions)


LINES_MEETING_THRESHOLDS_SQL = "select * from player_boxscores where pts >= 40 and ast >= 10 and tov <= 3"


def milestone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Double- and triple-double counts per player and season (seasons with at least one double)."""
    lines = lines_with_games(spark, folder, "history", ["season"],
                             ["game_id", "player_id", *C.MILESTONE_MEASURES])
    double, triple = C.milestone_flags()
    return (lines.groupBy("player_id", "season")
                 .agg(F.count_if(double).cast("bigint").alias("double_doubles"),
                      F.count_if(triple).cast("bigint").alias("triple_doubles"))
                 .where(F.col("double_doubles") > 0))


_HITS_SQL = ("(coalesce(pts >= 10, false)::int + coalesce(trb >= 10, false)::int + coalesce(ast >= 10, false)::int"
             " + coalesce(stl >= 10, false)::int + coalesce(blk >= 10, false)::int)")

MILESTONE_COUNTS_SQL = f"""
select player_id, season, count(*) filter (where {_HITS_SQL} >= 2) as double_doubles,
       count(*) filter (where {_HITS_SQL} >= 3) as triple_doubles
from player_boxscores p join games g using (game_id) group by all having double_doubles > 0
"""


def player_season_shooting(spark: SparkSession, folder: str) -> DataFrame:
    """Season shooting ratios per player from summed makes and attempts."""
    lines = lines_with_games(spark, folder, "history", ["season"],
                             ["game_id", "player_id", "fg", "fga", "fg3", "fg3a", "ft", "fta", "pts"])
    s = lines.groupBy("player_id", "season").agg(
        *[F.sum(c).alias(c) for c in ["fg", "fga", "fg3", "fg3a", "ft", "fta", "pts"]])
    return s.select("player_id", "season",
                    C.exact_ratio(F.col("fg"), F.col("fga")).alias("fg_pct"),
                    C.exact_ratio(F.col("fg3"), F.col("fg3a")).alias("fg3_pct"),
                    C.exact_ratio(F.col("ft"), F.col("fta")).alias("ft_pct"),
                    C.effective_fg(F.col("fg"), F.col("fg3"), F.col("fga")).alias("efg_pct"),
                    C.true_shooting(F.col("pts"), F.col("fga"), F.col("fta")).alias("ts_pct"))


PLAYER_SEASON_SHOOTING_SQL = """
with s as (select player_id, season, sum(fg)::decimal(20,4) fg, sum(fga)::decimal(20,4) fga,
                  sum(fg3)::decimal(20,4) fg3, sum(fg3a)::decimal(20,4) fg3a, sum(ft)::decimal(20,4) ft,
                  sum(fta)::decimal(20,4) fta, sum(pts)::decimal(20,4) pts
           from player_boxscores p join games g using (game_id) group by all)
select player_id, season,
       round(fg / nullif(fga, 0), 3)::decimal(5,3) as fg_pct,
       round(fg3 / nullif(fg3a, 0), 3)::decimal(5,3) as fg3_pct,
       round(ft / nullif(fta, 0), 3)::decimal(5,3) as ft_pct,
       round((fg + 0.5 * fg3) / nullif(fga, 0), 3)::decimal(5,3) as efg_pct,
       round(pts / nullif(2 * (fga + 0.44 * fta), 0), 3)::decimal(5,3) as ts_pct
from s
"""


def split_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names split into first, middle, last and suffix parts."""
    people = read_table(spark, folder, "players").select("player_id", "name")
    return people.select("player_id", C.split_person_name(F.col("name")).alias("n")).select("player_id", "n.*")


def cohort_leaderboard(spark: SparkSession, folder: str, patterns: Sequence[str] = COHORT_PATTERNS) -> DataFrame:
    """Points leaderboard of an initial-style first-name cohort, grouped by the name without dots.

    History and staged lines count together (a line present in both counts
    twice); namesakes merge under one ``name``.
    """
    cols = ["player_id", "pts"]
    lines = read_table(spark, folder, "player_boxscores").select(*cols).unionByName(
        read_table(spark, folder, "staging_player_boxscores").select(*cols))
    people = R.filter_pattern(read_table(spark, folder, "players"), "first_name", patterns) \
        .select("player_id", "name", C.strip_dots(F.col("first_name")).alias("f_name"))
    totals = (lines.join(people, "player_id", "inner")
                   .groupBy("f_name", "name").agg(F.sum("pts").cast("bigint").alias("pts")))
    ranked = R.rank_within_group(totals, ["f_name"], [F.desc_nulls_last("pts"), F.asc("name")])
    return ranked.select("f_name", "name", "pts", F.col("rank").cast("int"),
                         F.sum("pts").over(Window.partitionBy("f_name")).cast("bigint").alias("group_total"))


COHORT_LEADERBOARD_SQL = """
with l as (select player_id, pts from player_boxscores union all
           select player_id, pts from staging_player_boxscores),
t as (select replace(first_name, '.', '') as f_name, name, sum(pts) as pts
      from l join players using (player_id)
      where first_name like '_J' or first_name like '_.J_' group by all)
select f_name, name, pts,
       row_number() over (partition by f_name order by pts desc nulls last, name) as rank,
       sum(pts) over (partition by f_name) as group_total
from t
"""


def cumulative_points_by_state(spark: SparkSession, folder: str,
                               states: dict[str, str] = STATE_COLUMNS) -> DataFrame:
    """Year-end running career points of players born in each listed state, a column per state.

    Points are summed per state and day first, so the running window runs over
    a few thousand daily rows per state, not over every line.
    """
    people = read_table(spark, folder, "players").where(F.col("birth_state").isin(list(states))) \
        .select("player_id", "birth_state")
    lines = both_families(spark, folder, ["date"], ["game_id", "player_id", "pts"])
    daily = (lines.join(people, "player_id", "inner")
                  .groupBy("birth_state", "date").agg(F.sum("pts").alias("day_pts")))
    w = Window.partitionBy("birth_state").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("running", F.sum("day_pts").over(w))
    year_end = running.groupBy("birth_state", F.year("date").alias("year")) \
        .agg(F.max_by("running", "date").alias("running"))
    return year_end.groupBy("year").agg(*[
        F.max(F.when(F.col("birth_state") == s, F.col("running"))).cast("bigint").alias(c)
        for s, c in states.items()])


CUMULATIVE_POINTS_BY_STATE_SQL = """
with l as (
  select p.player_id, p.pts, g.date from player_boxscores p join games g using (game_id)
  union all
  select p.player_id, p.pts, g.date from staging_player_boxscores p join staging_games g using (game_id)),
d as (select birth_state, date, sum(pts) as day_pts from l join players using (player_id)
      where birth_state in ('Ohio', 'Pennsylvania', 'Michigan') group by all),
r as (select *, sum(day_pts) over (partition by birth_state order by date) as running from d),
y as (select birth_state, year(date) as year, arg_max(running, date) as running from r group by all)
select year,
       max(running) filter (where birth_state = 'Ohio') as ohio,
       max(running) filter (where birth_state = 'Pennsylvania') as pennsylvania,
       max(running) filter (where birth_state = 'Michigan') as michigan
from y group by year
"""


def prime_score_leaders(spark: SparkSession, folder: str, k: int = 10,
                        values: Sequence[int] = PRIMES_BELOW_100) -> DataFrame:
    """Players with the most games scoring a listed value, history and staging ranked apart.

    Each side's top ``k`` counts (ties by ``player_id``) are taken; a player in
    either list with at least one history hit is reported with the history count.
    """
    people = read_table(spark, folder, "players").select("player_id", "name")

    def counts(table: str) -> DataFrame:
        hits = R.filter_membership(read_table(spark, folder, table).select("player_id", "pts"), "pts", values)
        return (hits.join(people.select("player_id"), "player_id", "left_semi")
                    .groupBy("player_id").agg(F.count(F.lit(1)).alias("n")))

    history = counts("player_boxscores")
    top = [R.top_k(c, [F.desc("n"), F.asc("player_id")], k).select("player_id")
           for c in (history, counts("staging_player_boxscores"))]
    chosen = top[0].unionByName(top[1]).distinct()
    return (chosen.join(history, "player_id", "inner").join(people, "player_id", "inner")
                  .select("player_id", "name", F.col("n").alias("group_total")))


_PRIMES_SQL = ", ".join(str(p) for p in PRIMES_BELOW_100)

PRIME_SCORE_LEADERS_SQL = f"""
with h as (select player_id, count(*) as n from player_boxscores
           where pts in ({_PRIMES_SQL}) and player_id in (select player_id from players) group by all),
s as (select player_id, count(*) as n from staging_player_boxscores
      where pts in ({_PRIMES_SQL}) and player_id in (select player_id from players) group by all),
top as (select player_id from (select * from h order by n desc, player_id limit 10)
        union select player_id from (select * from s order by n desc, player_id limit 10))
select player_id, name, h.n as group_total from top join h using (player_id) join players using (player_id)
"""


def triple_double_tracker(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """A season's triple-double count with the latest date and that line's player.

    One aggregation: the latest line is the minimum of (days before a far
    date, ``_id``), so ties on the date go to the smaller ``_id``.
    """
    facts = facts_from_folder(spark, folder).where(F.col("triple_double") & (F.col("season") == season))
    latest_key = F.struct(F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("event_date")).alias("k"),
                          F.col("_id"), F.col("player_id"), F.col("event_date"))
    agg = facts.groupBy("season").agg(F.count(F.lit(1)).alias("triple_double_count"),
                                      F.min(latest_key).alias("m"))
    names = read_table(spark, folder, "players").select("player_id", "name")
    return (agg.select("season", "triple_double_count", F.col("m.event_date").alias("max_game_date"),
                       F.col("m.player_id").alias("player_id"))
               .join(names, "player_id", "left")
               .select("season", "triple_double_count", "max_game_date", "player_id", "name"))


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's line of every game, in history or staging, with opponent, result and stored findings.

    History comes before staging, for a line as for its game; of repeated rows the one with the most points
    counts.  A line without a game has no date, opponent or result.
    """
    lines = R.union_main_staging(read_table(spark, folder, "player_boxscores"),
                                 read_table(spark, folder, "staging_player_boxscores"), flag="staged")
    lines = R.best_per_key(lines.select("_id", "game_id", "player_id", "team_id", "mp", "pts", "trb", "ast", "staged"),
                     "_id", [~F.col("staged"), *map(F.col, ("pts", "mp", "trb", "ast", "game_id", "team_id", "player_id"))])
    total = F.col("home_team_pts") + F.col("away_team_pts")
    stored, waiting = [
        R.best_per_key(read_table(spark, folder, name), "game_id", [total, F.col("venue"), F.col("away_team_id")]).select(
            "game_id", F.struct("date", "game_type", "home_team_id", "away_team_id", "home_team_pts", "away_team_pts")
            .alias("game")) for name in ("games", "staging_games")]
    lines = R.join_with_fallback(lines, stored, waiting, "game_id", "game")
    lines = lines.select("*", F.col("game").isNotNull().alias("has_game"), "game.*")
    home = F.col("team_id") == F.col("home_team_id")
    own = F.when(home, F.col("home_team_pts")).otherwise(F.col("away_team_pts"))
    other = F.when(home, F.col("away_team_pts")).otherwise(F.col("home_team_pts"))
    findings = read_table(spark, folder, "stat_firsts").select(F.col("_id").alias("finding")).distinct()
    log = (lines.join(read_table(spark, folder, "players").select("player_id", "name"), "player_id", "left")
           .join(findings, F.col("finding") == F.concat("player_id", F.lit("_"), F.date_format("date", "yyyy-MM-dd")),
                 "left"))
    return log.select(
        "_id", "player_id", "name", "date", "game_type", "team_id",
        F.when(F.col("has_game"), F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id"))).alias("opp_team_id"),
        F.when(F.col("has_game"), F.when(own > other, "win").otherwise("loss")).alias("player_win_lose"),
        "mp", "pts", "trb", "ast", "staged", F.col("finding").isNotNull().alias("has_finding"))


PLAYER_GAME_LOG_SQL = """
with l as (select * from (
  select *, row_number() over (partition by _id order by staged, pts desc nulls last, mp desc nulls last,
                               trb desc nulls last, ast desc nulls last, game_id desc, team_id desc, player_id desc) as place
  from (select *, false as staged from player_boxscores
        union all by name select *, true as staged from staging_player_boxscores)) where place = 1),
g as (select * from (
  select *, row_number() over (partition by game_id order by staged, home_team_pts + away_team_pts desc nulls last,
                               venue desc nulls last, away_team_id desc nulls last, date desc nulls last,
                               away_team_pts desc nulls last) as place
  from (select *, false as staged from games union all by name select *, true as staged from staging_games))
  where place = 1)
select l._id, l.player_id, p.name, g.date, g.game_type, l.team_id,
       case when g.game_id is null then null when l.team_id = g.home_team_id then g.away_team_id
            else g.home_team_id end as opp_team_id,
       case when g.game_id is null then null
            when case when l.team_id = g.home_team_id then g.home_team_pts > g.away_team_pts
                      else g.away_team_pts > g.home_team_pts end then 'win' else 'loss' end as player_win_lose,
       l.mp, l.pts, l.trb, l.ast, l.staged,
       g.date is not null and l.player_id || '_' || strftime(g.date, '%Y-%m-%d') in (select _id from stat_firsts)
         as has_finding
from l left join g using (game_id) left join players p on p.player_id = l.player_id
"""


# ---------------------------------------------------------------------------
# Team and game reports
# ---------------------------------------------------------------------------

def team_opponent_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Each history game as two team-versus-opponent rows."""
    return team_sides(read_table(spark, folder, "games")).select(
        "game_id", "date", "team_id", "opponent_id", "side", "pts", "opp_pts", "ot", "game_type", "season")


TEAM_OPPONENT_SIDES_SQL = """
select game_id, date, home_team_id as team_id, away_team_id as opponent_id, 'home' as side,
       home_team_pts as pts, away_team_pts as opp_pts, ot, game_type, season from games
union all
select game_id, date, away_team_id, home_team_id, 'away', away_team_pts, home_team_pts, ot, game_type, season
from games
"""


def team_season_records(spark: SparkSession, folder: str, left_out: DataFrame | None = None) -> DataFrame:
    """Wins, losses, games and win share per team, season and game type, without the games in ``left_out``."""
    sides = team_sides(without_games(read_table(spark, folder, "games"), left_out))
    return sides.groupBy("team_id", "season", "game_type").agg(
        *R.outcome_counts(F.col("pts") > F.col("opp_pts"), F.col("pts") < F.col("opp_pts")))


_SIDES_SQL = """(select home_team_id as team_id, away_team_id as opponent_id, home_team_pts as pts,
                 away_team_pts as opp_pts, date, season, game_type from games
          union all
          select away_team_id, home_team_id, away_team_pts, home_team_pts, date, season, game_type from games)"""

TEAM_SEASON_RECORDS_SQL = f"""
with c as (select team_id, season, game_type, count(*) filter (where pts > opp_pts) as wins,
                  count(*) filter (where pts < opp_pts) as losses from {_SIDES_SQL} group by all)
select *, wins + losses as games,
       round(wins::decimal(20,4) / nullif(wins + losses, 0), 3)::decimal(4,3) as win_pct from c
"""


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """All-time wins and losses of each team against each opponent, with the last meeting."""
    sides = team_sides(read_table(spark, folder, "games"))
    return sides.groupBy("team_id", "opponent_id").agg(
        F.count_if(F.col("pts") > F.col("opp_pts")).cast("bigint").alias("wins"),
        F.count_if(F.col("pts") < F.col("opp_pts")).cast("bigint").alias("losses"),
        F.max("date").alias("last_met"))


HEAD_TO_HEAD_RECORDS_SQL = f"""
select team_id, opponent_id, count(*) filter (where pts > opp_pts) as wins,
       count(*) filter (where pts < opp_pts) as losses, max(date) as last_met
from {_SIDES_SQL} group by all
"""


def home_win_share_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Share of games won by the home side per season and game type."""
    games = read_table(spark, folder, "games").where(
        F.col("home_team_pts").isNotNull() & F.col("away_team_pts").isNotNull())
    agg = games.groupBy("season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_team_pts") > F.col("away_team_pts")).cast("bigint").alias("home_wins"))
    return agg.withColumn("home_share", decimal_share(F.col("home_wins"), F.col("games")))


HOME_WIN_SHARE_BY_SEASON_SQL = """
with c as (select season, game_type, count(*) as games,
                  count(*) filter (where home_team_pts > away_team_pts) as home_wins
           from games where home_team_pts is not null and away_team_pts is not null group by all)
select *, round(home_wins::decimal(20,4) / games, 3)::decimal(4,3) as home_share from c
"""


def game_outcome_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Team lines ranked by points inside each game: rank 1 wins, rank 2 loses."""
    lines = read_table(spark, folder, "team_boxscores").select("_id", "game_id", "team_id", "pts")
    ranked = R.rank_within_group(lines, ["game_id"], [F.desc_nulls_last("pts"), F.asc("team_id"), F.asc("_id")])
    return ranked.select("_id", "game_id", "team_id", "pts", F.col("rank").cast("int"),
                         F.when(F.col("rank") == 1, "win").when(F.col("rank") == 2, "loss").alias("outcome"))


GAME_OUTCOME_BY_RANK_SQL = """
select _id, game_id, team_id, pts, rank,
       case rank when 1 then 'win' when 2 then 'loss' end as outcome
from (select *, row_number() over (partition by game_id order by pts desc nulls last, team_id, _id) as rank
      from team_boxscores)
"""


def win_rate_by_moon_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses and win share of each team by the moon phase on game day."""
    games = read_table(spark, folder, "games")
    phases = read_table(spark, folder, "moon_phases")
    sides = team_sides(games.join(phases, "date", "inner"), keep=["phase"])
    agg = sides.groupBy("team_id", "phase").agg(
        *R.outcome_counts(F.col("pts") > F.col("opp_pts"), F.col("pts") < F.col("opp_pts")))
    return agg.select("team_id", "phase", R.ordinal("phase", MOON_PHASES).alias("phase_order"),
                      "wins", "losses", "games", "win_pct")


_PHASE_LIST_SQL = ", ".join(f"'{p}'" for p in MOON_PHASES)

WIN_RATE_BY_MOON_PHASE_SQL = f"""
with s as (select home_team_id as team_id, home_team_pts as pts, away_team_pts as opp_pts, date from games
           union all select away_team_id, away_team_pts, home_team_pts, date from games),
c as (select team_id, phase, count(*) filter (where pts > opp_pts) as wins,
             count(*) filter (where pts < opp_pts) as losses
      from s join moon_phases using (date) group by all)
select team_id, phase,
       coalesce(nullif(list_position([{_PHASE_LIST_SQL}], phase), 0), 9) as phase_order,
       wins, losses, wins + losses as games,
       round(wins::decimal(20,4) / nullif(wins + losses, 0), 3)::decimal(4,3) as win_pct
from c
"""


def multi_overtime_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Which teams met in regular-season games with two or more overtimes, as a long matrix.

    Rows are teams with such a game; members are every team code in the games table.
    """
    games = read_table(spark, folder, "games")
    members = (games.select(F.explode(F.array("home_team_id", "away_team_id")).alias("member")).distinct()
                    .where("member is not null"))
    long_games = games.where((F.col("game_type") == "Regular Season") & ~F.col("ot").isin("REG", "OT"))
    met = team_sides(long_games).select("team_id", F.col("opponent_id").alias("member")).distinct() \
        .withColumn("met", F.lit(1))
    teams = met.select("team_id").distinct()
    grid = teams.join(members)
    return (grid.join(met, ["team_id", "member"], "left")
                .select("team_id", "member",
                        F.when(F.col("team_id") == F.col("member"), 9)
                         .when(F.col("met").isNotNull(), 1).otherwise(0).cast("int").alias("cell")))


MULTI_OVERTIME_MATCHUPS_SQL = """
with m as (select home_team_id as c from games union select away_team_id from games),
l as (select home_team_id as a, away_team_id as b from games
      where game_type = 'Regular Season' and ot not in ('REG', 'OT')
      union select away_team_id, home_team_id from games
      where game_type = 'Regular Season' and ot not in ('REG', 'OT')),
t as (select distinct a from l)
select t.a as team_id, m.c as member,
       case when t.a = m.c then 9 when exists (select 1 from l where l.a = t.a and l.b = m.c) then 1 else 0 end as cell
from t, m where m.c is not null
"""


def boxscore_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Team lines whose total, summed player lines and game score are not all equal.

    A null anywhere counts as a disagreement.  The result lists games to keep
    out of reports (see ``without_games``).
    """
    teams = read_table(spark, folder, "team_boxscores").groupBy("game_id", "team_id") \
        .agg(F.min_by("pts", F.struct("_id", "pts")).alias("team_pts"))
    lines = read_table(spark, folder, "player_boxscores").groupBy("game_id", "team_id") \
        .agg(F.sum("pts").cast("bigint").alias("lines_pts"))
    g = read_table(spark, folder, "games")
    first_game = g.groupBy("game_id").agg(F.min(F.struct(
        F.col("venue").isNull().alias("n"), "venue", "home_team_id", "home_team_pts",
        "away_team_id", "away_team_pts")).alias("g"))
    x = teams.join(lines, ["game_id", "team_id"], "left").join(first_game, "game_id", "left")
    score = (F.when(F.col("team_id") == F.col("g.home_team_id"), F.col("g.home_team_pts"))
              .when(F.col("team_id") == F.col("g.away_team_id"), F.col("g.away_team_pts")))
    x = x.select("game_id", "team_id", "team_pts", "lines_pts", score.cast("int").alias("score"))
    agree = (F.col("team_pts") == F.col("lines_pts")) & (F.col("lines_pts") == F.col("score"))
    return x.where(~F.coalesce(agree, F.lit(False)))


BOXSCORE_CONSISTENCY_CHECK_SQL = """
with t as (select game_id, team_id, arg_min(pts, _id) as team_pts from team_boxscores group by all),
l as (select game_id, team_id, sum(pts) as lines_pts from player_boxscores group by all),
g as (select * from (select *, row_number() over (partition by game_id order by venue nulls last,
                      home_team_id, home_team_pts, away_team_id, away_team_pts) as rn from games) where rn = 1),
x as (select t.game_id, t.team_id, t.team_pts, l.lines_pts,
             case when t.team_id = g.home_team_id then g.home_team_pts
                  when t.team_id = g.away_team_id then g.away_team_pts end as score
      from t left join l using (game_id, team_id) left join g using (game_id))
select * from x where not coalesce(team_pts = lines_pts and lines_pts = score, false)
"""


def without_games(df: DataFrame, listed: DataFrame | None) -> DataFrame:
    """``df`` without the games in ``listed``, if there is such a list."""
    return df if listed is None else R.anti_join_new_rows(df, listed, "game_id")


# ---------------------------------------------------------------------------
# Watermarks, seasons and staging summaries
# ---------------------------------------------------------------------------

def latest_game_date(spark: SparkSession, folder: str) -> DataFrame:
    """Latest game date in history, in staging and across both, in one aggregation."""
    both = R.union_main_staging(read_table(spark, folder, "games").select("date"),
                                read_table(spark, folder, "staging_games").select("date"), flag="staged")
    return both.agg(F.max(F.when(~F.col("staged"), F.col("date"))).alias("main_latest"),
                    F.max(F.when(F.col("staged"), F.col("date"))).alias("staging_latest"),
                    F.max("date").alias("overall"))


LATEST_GAME_DATE_SQL = """
select (select max(date) from games) as main_latest, (select max(date) from staging_games) as staging_latest,
       greatest((select max(date) from games), (select max(date) from staging_games)) as overall
"""


def season_of_run(top: Column, as_of: dt.date) -> Column:
    """The highest stored season, plus one when the run is in July or later of that year."""
    return F.when((F.lit(as_of.month) >= 7) & (F.lit(as_of.year) == top), top + 1).otherwise(top)


def current_season(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    games = read_table(spark, folder, "games")
    return games.agg(season_of_run(F.max("season"), as_of).cast("int").alias("season"))


CURRENT_SEASON_SQL = """
select case when month(date '2025-01-20') >= 7 and year(date '2025-01-20') = max(season)
            then max(season) + 1 else max(season) end as season from games
"""


def staging_game_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging_games").groupBy("game_type").agg(F.count(F.lit(1)).alias("n"))


STAGING_GAME_TYPES_SQL = "select game_type, count(*) as n from staging_games group by game_type"


def known_game_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct game ids over the six game and line tables, with where they occur."""
    parts = []
    for table, in_games, in_lines in [("games", True, False), ("staging_games", True, False),
                                      ("team_boxscores", False, False), ("staging_team_boxscores", False, False),
                                      ("player_boxscores", False, True), ("staging_player_boxscores", False, True)]:
        parts.append(read_table(spark, folder, table).select(
            "game_id", F.lit(in_games).alias("g"), F.lit(in_lines).alias("l")))
    allkeys = parts[0]
    for p in parts[1:]:
        allkeys = allkeys.unionByName(p)
    return allkeys.groupBy("game_id").agg(F.bool_or("g").alias("in_games"), F.bool_or("l").alias("in_lines"))


KNOWN_GAME_KEYS_SQL = """
with k as (select game_id, true as g, false as l from games union all select game_id, true, false from staging_games
  union all select game_id, false, false from team_boxscores union all select game_id, false, false from staging_team_boxscores
  union all select game_id, false, true from player_boxscores union all select game_id, false, true from staging_player_boxscores)
select game_id, bool_or(g) as in_games, bool_or(l) as in_lines from k group by game_id
"""

STAGING_TABLES = ["staging_games", "staging_team_boxscores", "staging_player_boxscores"]


def staging_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row duplicates in each staging table (nulls compare equal)."""
    out = None
    for t in STAGING_TABLES:
        one = R.count_duplicate_rows(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


STAGING_DUPLICATE_AUDIT_SQL = """
select 'staging_games' as table_name, (select count(*) from staging_games) as rows,
       (select count(*) from staging_games) - (select count(*) from (select distinct * from staging_games)) as duplicates
union all
select 'staging_team_boxscores', (select count(*) from staging_team_boxscores),
       (select count(*) from staging_team_boxscores) - (select count(*) from (select distinct * from staging_team_boxscores))
union all
select 'staging_player_boxscores', (select count(*) from staging_player_boxscores),
       (select count(*) from staging_player_boxscores) - (select count(*) from (select distinct * from staging_player_boxscores))
"""


def unmapped_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Staged venues with no entry in the venue lookup (exact text); any row rejects the batch."""
    staged = read_table(spark, folder, "staging_games").select("venue")
    known = read_table(spark, folder, "venues").select("venue").distinct()
    return staged.join(known, "venue", "left_anti").groupBy("venue") \
        .agg(F.count(F.lit(1)).alias("n"))


UNMAPPED_VENUES_SQL = """
select venue, count(*) as n from staging_games s
where not exists (select 1 from venues v where v.venue = s.venue) group by venue
"""


def staging_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Dry run of promotion: the first ``n`` pending staged games and how many remain."""
    games = read_table(spark, folder, "games")
    pending = R.anti_join_new_rows(read_table(spark, folder, "staging_games").distinct(), games, "game_id")
    remaining = max(pending.count() - n, 0)
    order = [F.asc("date"), F.asc("game_id"), F.asc_nulls_last("venue"), F.asc("home_team_pts"),
             F.asc("away_team_pts")]
    first = R.top_k(pending, order, n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "game_id", "date", "home_team_id", "away_team_id",
                        F.lit(remaining).cast("bigint").alias("remaining"))


STAGING_PREVIEW_SQL = """
with p as (select distinct * from staging_games s where game_id not in (select game_id from games))
select row_number() over (order by date, game_id, venue nulls last, home_team_pts, away_team_pts) as position,
       game_id, date, home_team_id, away_team_id,
       greatest((select count(*) from p) - 5, 0) as remaining
from p order by date, game_id, venue nulls last, home_team_pts, away_team_pts limit 5
"""
