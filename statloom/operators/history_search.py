"""Firsts of every past day: lines that no earlier line matched when they were played.

Draws are tried in order, a few at a time, and only for days that still lack findings.  Under a draw, lines are reduced to those
that no earlier line equals or exceeds (``first_lines``); only these meet each other, and a line is stored or sent once
for a draw at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.catalogue import FLAG_STATS, NUMERIC_STATS, Attribute
from statloom.operators.first_lines import SCALE, Draw, blocks, bound, drawn_values, firsts_of_draws
from statloom.session import materialize
from statloom.sources.tables import FINDINGS_DDL, STATS_DDL

#: Lines of history that a task takes together.
LINES_PER_STRETCH = 100_000

#: Draws of the first round; each further round tries twice as many.
FIRST_DRAWS = 6

#: The strongest lines of a group that are tried for all open lines at once, before these are compared with each other.
TRIED_AT_ONCE = 64

#: Findings that are shortened in one pass over history.
SHORTENED_TOGETHER = 10_000


def history_lines(facts: DataFrame, draws: Sequence[Draw]) -> DataFrame:
    """``day, line, player_id, game_id, team_id, game_type`` and the drawn attributes as ``v_<name>``.

    ``line`` orders the lines of a day by id, result and venue.
    """
    line = F.row_number().over(Window.partitionBy("event_date").orderBy(
        "_id", "player_win_lose", "venue", F.xxhash64(*[c for c in facts.columns])))
    return (facts.where("game_type is not null").withColumn("line", line)
            .select(F.unix_date("event_date").alias("day"), "line", "player_id", "game_id", "team_id", "game_type",
                    *drawn_values(draws)))


def as_numbers(lines: pd.DataFrame, wanted: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The columns of ``lines`` in both, with a number in place of each text; only equal texts share one.  Null is NaN."""
    both = pd.concat([lines, wanted[lines.columns]], ignore_index=True)
    for name in both.columns:
        if not pd.api.types.is_numeric_dtype(both[name]):
            codes = pd.factorize(both[name])[0]
            both[name] = np.where(codes < 0, np.nan, codes)
    return both.iloc[:len(lines)], both.iloc[len(lines):]


def best_of_day(hits: DataFrame, n_players: int) -> DataFrame:
    """Each day's first hits of ``n_players`` players, by draw and then by line."""
    order = F.struct("draw_no", "line")
    best = hits.groupBy("day", "player_id").agg(F.min_by(F.struct(*hits.columns), order).alias("hit")).select("hit.*")
    place = F.row_number().over(Window.partitionBy("day").orderBy("draw_no", "line"))
    return best.withColumn("_nth", place).where(F.col("_nth") <= n_players).drop("_nth")


def value_text(a: Attribute, bound: float, own: object) -> str:
    """A bound as stored: numbers without padding, flags as ``true``, texts as they are."""
    if a.stat in FLAG_STATS:
        return "true"
    return format((Decimal(int(bound)) / SCALE).normalize(), "f") if a.stat in NUMERIC_STATS else str(own)


def met_sets(lines: DataFrame, hits: pd.DataFrame, draws: Sequence[Draw], lines_per_stretch: int) -> DataFrame:
    """``day, line, sets``: which sets of a hit's predicates lines met before, as bits of a number."""
    n_sets = 1 << max(len(draws[number]) for number in hits["draw_no"].unique())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met = np.zeros((len(hits), n_sets), dtype=bool)
        for held in blocks(batches, lines_per_stretch):
            held, own = as_numbers(held.sort_values(["game_type", "day"]), hits)
            # Sorted by game type and day, the earlier lines that count against a hit are one slice.
            order, own_order = (lines["game_type"].to_numpy() * 1e7 + lines["day"].to_numpy() for lines in (held, own))
            begin = np.searchsorted(held["game_type"].to_numpy(), own["game_type"].to_numpy())
            same_day, end = (np.searchsorted(order, own_order, side) for side in ("left", "right"))
            player, own_player = held["player_id"].to_numpy(), own["player_id"].to_numpy()
            values = {name: held[name].to_numpy(dtype=float) for name in held.columns if name.startswith("v_")}
            bounds = {name: own[name].to_numpy(dtype=float) for name in values}
            for i, number in enumerate(hits["draw_no"]):
                sets = np.zeros(end[i] - begin[i], dtype=np.int32)
                for k, a in enumerate(draws[number]):
                    compare = {">=": np.greater_equal, "<=": np.less_equal, "=": np.equal}[a.test]
                    least = bound(a, bounds[f"v_{a.stat}"][i:i + 1])[0]
                    sets |= compare(values[f"v_{a.stat}"][begin[i]:end[i]], least).astype(np.int32) << k
                earlier = same_day[i] - begin[i]
                others = sets[earlier:][player[same_day[i]:end[i]] != own_player[i]]
                met[i] |= np.bincount(sets[:earlier], minlength=n_sets) + np.bincount(others, minlength=n_sets) > 0
        yield pd.DataFrame({"day": hits["day"], "line": hits["line"], "sets": [np.flatnonzero(sets) for sets in met]})

    drawn = sorted({f"v_{a.stat}" for number in hits["draw_no"].unique() for a in draws[number]})
    return lines.select("day", "player_id", "game_type", *drawn).mapInPandas(scan, "day int, line int, sets array<long>")


def shortened(lines: DataFrame, hits: DataFrame, draws: Sequence[Draw], lines_per_stretch: int) -> DataFrame:
    """``hits`` with ``stats``: their predicates, least relevant ones dropped while no line met the rest before.

    A day has few hits, so a part of them goes to every task that reads history.
    """
    def with_stats(batches):
        for batch in batches:
            stats = []
            lines = batch.drop(columns="sets")
            numbers, _ = as_numbers(lines, lines)
            for i, hit in enumerate(batch.to_dict("records")):
                draw = draws[hit["draw_no"]]
                bounds = [bound(a, numbers[f"v_{a.stat}"].to_numpy(dtype=float)[i:i + 1])[0] for a in draw]
                sets = [] if hit["sets"] is None else [int(s) for s in hit["sets"]]
                kept = (1 << len(draw)) - 1
                for k in sorted(range(len(draw)), key=lambda k: -draw[k].relevance):
                    rest = kept & ~(1 << k)
                    if rest and not any(s & rest == rest for s in sets):
                        kept = rest
                stats.append([{"stat_name": a.stat, "operator": a.test, "value": value_text(a, b, hit[f"v_{a.stat}"])}
                              for k, (a, b) in enumerate(zip(draw, bounds)) if kept >> k & 1])
            yield batch[keys].assign(stats=stats)

    keys = ["day", "player_id", "game_id", "game_type", "team_id"]
    hits = materialize(lines.join(F.broadcast(hits.select("day", "line", "draw_no")), ["day", "line"]), "hits")
    parts = -(-hits.count() // SHORTENED_TOGETHER)
    met = [met_sets(lines, some, draws, lines_per_stretch) for part in range(parts)
           if len(some := hits.where(F.pmod(F.hash("day", "line"), F.lit(parts)) == part).toPandas())]
    if not met:
        return hits.sparkSession.createDataFrame([], f"day int, player_id string, game_id string, game_type string, team_id string, stats {STATS_DDL}")
    sets = (reduce(DataFrame.unionByName, met).groupBy("day", "line")
            .agg(F.array_distinct(F.flatten(F.collect_list("sets"))).alias("sets")))
    ddl = f"day int, player_id string, game_id string, game_type string, team_id string, stats {STATS_DDL}"
    return hits.join(sets, ["day", "line"], "left").mapInPandas(with_stats, ddl)


def firsts_of_every_day(facts: DataFrame, players: DataFrame, draws: Sequence[Draw], n_players: int = 3,
                        lines_per_stretch: int = LINES_PER_STRETCH) -> DataFrame:
    """Findings of each day in ``facts``, at most ``n_players`` a day and of different players.

    A line is a first if no line of its game type met its bounds on an earlier day, nor another player's on the same day.
    Later days change nothing.  No facts give no findings; null attributes neither make nor prevent a first.
    """
    lines = materialize(history_lines(facts, draws), "history-lines")
    full = facts.sparkSession.createDataFrame([], "day int, full boolean")
    hits, start, size = None, 0, FIRST_DRAWS
    while start < len(draws):
        wanted = lines.join(F.broadcast(full), "day", "left").withColumn("wanted", F.col("full").isNull())
        if wanted.where("wanted").isEmpty():
            break
        batch = {number: draws[number] for number in range(start, min(start + size, len(draws)))}
        found = firsts_of_draws(wanted, batch, lines_per_stretch, TRIED_AT_ONCE)
        hits = materialize(best_of_day(found if hits is None else hits.unionByName(found), n_players), "day-firsts")
        full = hits.groupBy("day").count().where(F.col("count") >= n_players).select("day", F.lit(True).alias("full"))
        start, size = start + size, 2 * size
    if hits is None:
        return facts.sparkSession.createDataFrame([], FINDINGS_DDL)
    names = players.select("player_id", F.col("name").alias("player_name"))
    date = F.date_from_unix_date("day")
    return (shortened(lines, hits, draws, lines_per_stretch).join(names, "player_id", "left")
            .select(F.concat_ws("_", "player_id", date).alias("_id"), "player_id", "player_name", date.alias("date"),
                    "game_id", "stats", "game_type", "team_id"))
