"""The daily search for "first ever" findings among staged lines.

A draw is a list of catalogue attributes.  Every staged line turns it into bounds of its own, and is a first
if no comparison line meets them all: no history line of the same game type, and no staged line of another
player.  Draws are tried in order, smaller ones first and a few at a time, until enough players have a first,
so most draws are never run.

For one draw, comparison lines are reduced to those that no other one equals or exceeds in all its attributes, and only these
meet the staged lines (``first_lines``).  Each finding is then shortened, least relevant attribute first, while it
stays a first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from statloom.operators import discovery as D
from statloom.operators.catalogue import CATALOGUE, DEFAULT_SCHEDULE, FLAG_STATS, NUMERIC_STATS, Attribute
from statloom.operators.first_lines import Draw, drawn_values, firsts_of_draws
from statloom.operators.relational import COMPARATORS, seeded_order
from statloom.plans.facts import FACT_COLUMNS
from statloom.session import materialize
from statloom.sources.tables import FINDINGS_DDL, STATS_DDL

CANDIDATE_COLUMNS = [c for c in FACT_COLUMNS if c != "staged"] + ["event_date"]

# Draws tried in one Spark job at first; each further job tries twice as many.
FIRST_DRAWS = 4


def candidate_lines(facts: DataFrame) -> DataFrame:
    """Distinct staged facts, keyed by a hash of the whole row."""
    staged = facts.where(F.col("staged")).select(*CANDIDATE_COLUMNS).distinct()
    return staged.withColumn("cand_key", F.sha2(F.to_json(F.struct(*CANDIDATE_COLUMNS)), 256))


def seeded_draws(spark: SparkSession, seed: int, schedule: Sequence[tuple[int, int]] = DEFAULT_SCHEDULE,
                 catalogue: Sequence[Attribute] = CATALOGUE) -> list[Draw]:
    """The day's weighted draws of catalogue attributes, in the order of the schedule."""
    day = spark.range(1).select(F.lit("day").alias("day"))
    draws = day.select(D.draw_combinations("day", seed, schedule, catalogue).alias("draws")).first()["draws"]
    return [[catalogue[i] for i in draw["entries"]] for draw in draws]


def stated_draws(draws: DataFrame) -> list[Draw]:
    """The draws of a table ``draw_no, attributes``, in order.  A step above 0 rounds a bound."""
    def attribute(a: Row) -> Attribute:
        rounding = ("down" if a["operator"] == ">=" else "up") if float(a["step"]) > 0 else None
        return Attribute(a["stat_name"], a["relevance"], a["operator"], rounding, a["step"], a["zero_ok"],
                         only_true=a["stat_name"] in FLAG_STATS)
    return [[attribute(a) for a in row["attributes"]] for row in draws.orderBy("draw_no").collect()]


def lines_to_compare(candidates: DataFrame, facts: DataFrame, draws: Sequence[Draw]) -> DataFrame:
    """History as lines of nobody on day 0, which count for everybody, and candidates as wanted lines of day 1."""
    nobody = F.lit(None).cast("string")
    history = facts.where(~F.col("staged")).select(F.lit(0).alias("day"), nobody.alias("line"), F.lit(False).alias("wanted"),
                                                   nobody.alias("player_id"), "game_type", *drawn_values(draws))
    return history.unionByName(candidates.select(F.lit(1).alias("day"), F.col("cand_key").alias("line"), F.lit(True).alias("wanted"),
                                                 "player_id", "game_type", *drawn_values(draws)))


def stats_of(draw: Draw) -> Column:
    """A candidate's own bounds under a draw, as stored."""
    return F.array(*[F.struct(F.lit(a.stat).alias("stat_name"), F.lit(a.test).alias("operator"),
                              D.entry_value_text(a, D.entry_bound(a, F.col(a.stat))).alias("value")) for a in draw]).cast(STATS_DDL)


def first_players(candidates: DataFrame, facts: DataFrame, draws: Sequence[Draw], n_players: int) -> list[Row]:
    """The first hits of ``n_players`` players, by draw and then by the candidates' ``place``."""
    lines = lines_to_compare(candidates, facts, draws)
    found: list[Row] = []
    start, size = 0, FIRST_DRAWS
    while start < len(draws) and len(found) < n_players:
        batch = {number: draws[number] for number in range(start, min(start + size, len(draws)))}
        firsts = firsts_of_draws(lines, batch).select("draw_no", F.col("line").alias("cand_key"))
        hits = candidates.join(firsts, "cand_key").where(~F.col("player_id").isin([hit["player_id"] for hit in found]))
        order = F.struct("draw_no", "place")
        best = hits.groupBy("player_id").agg(F.min(order).alias("order"), F.min_by("cand_key", order).alias("cand_key"))
        best = best.orderBy("order").limit(n_players - len(found)).select("cand_key", "order.draw_no").collect()
        for hit in best:
            line = candidates.where(F.col("cand_key") == hit["cand_key"])
            found.append(line.select("player_id", F.lit(hit["draw_no"]).alias("draw_no"), "line",
                                     stats_of(draws[hit["draw_no"]]).alias("stats")).first())
        start, size = start + size, 2 * size
    return found


def meets(facts_stat: str, test: str, value: str) -> Column:
    """Whether a comparison line meets a predicate; a null never does."""
    if facts_stat in FLAG_STATS:
        bound, column = F.lit(value == "true"), F.col(facts_stat)
    elif facts_stat in NUMERIC_STATS:
        bound, column = F.lit(float(value)), F.col(facts_stat).cast("double")
    else:
        bound, column = F.lit(value), F.col(facts_stat)
    return F.coalesce(COMPARATORS[test](column, bound), F.lit(False))


def shorten(hits: Sequence[Row], facts: DataFrame, draws: Sequence[Draw]) -> list[list[Row]]:
    """The predicates that each hit keeps: the least relevant ones go while no comparison line meets the rest.

    One scan finds which sets of a hit's predicates comparison lines meet, at most ``2 ** 9`` for each hit.
    """
    met = []
    for number, hit in enumerate(hits):
        rivals = (F.col("game_type") == hit["line"]["game_type"]) & (~F.col("staged")
                                                                     | (F.col("player_id") != hit["player_id"]))
        bits = [F.when(meets(s["stat_name"], s["operator"], s["value"]), 1 << i).otherwise(0)
                for i, s in enumerate(hit["stats"])]
        met.append(facts.where(rivals).select(F.lit(number).alias("hit"), reduce(Column.bitwiseOR, bits).alias("met")))
    sets = reduce(DataFrame.unionByName, met).distinct().collect()
    kept_stats = []
    for number, hit in enumerate(hits):
        matched = [row["met"] for row in sets if row["hit"] == number]
        relevance = [a.relevance for a in draws[hit["draw_no"]]]
        kept = (1 << len(relevance)) - 1
        for i in sorted(range(len(relevance)), key=lambda i: -relevance[i]):
            rest = kept & ~(1 << i)
            if rest and not any(m & rest == rest for m in matched):
                kept = rest
        kept_stats.append([s for i, s in enumerate(hit["stats"]) if kept >> i & 1])
    return kept_stats


def find_firsts(candidates: DataFrame, facts: DataFrame, players: DataFrame, draws: Sequence[Draw],
                n_players: int) -> DataFrame:
    """Up to ``n_players`` findings of different players, in the stored-finding shape.

    ``candidates`` have the columns of ``candidate_lines`` and ``place``, the order in which they are tried.
    """
    spark = facts.sparkSession
    drawn = sorted({a.stat for draw in draws for a in draw} | {"game_type", "player_id", "staged"})
    facts = materialize(facts.select(*drawn), "comparison-lines")
    line = F.struct("game_id", "event_date", "game_type", "team_id").alias("line")
    candidates = materialize(candidates.select("*", line), "candidates")
    hits = first_players(candidates, facts, draws, n_players)
    kept = shorten(hits, facts, draws) if hits else []
    rows = [(f"{hit['player_id']}_{hit['line']['event_date']:%Y-%m-%d}", hit["player_id"], None,
             hit["line"]["event_date"], hit["line"]["game_id"], stats, hit["line"]["game_type"], hit["line"]["team_id"])
            for hit, stats in zip(hits, kept)]
    found = spark.createDataFrame(rows, FINDINGS_DDL)
    names = players.select("player_id", F.col("name").alias("player_name"))
    return found.drop("player_name").join(names, "player_id", "left").select(*found.columns)


def discover_firsts(facts: DataFrame, players: DataFrame, seed: int, n_players: int = 3,
                    schedule: Sequence[tuple[int, int]] = DEFAULT_SCHEDULE) -> DataFrame:
    """New findings under the day's seeded draws; candidates are tried in a seeded order."""
    candidates = candidate_lines(facts).withColumn("place", seeded_order("cand_key", seed))
    return find_firsts(candidates, facts, players, seeded_draws(facts.sparkSession, seed, schedule), n_players)


def discover_firsts_of_draws(facts: DataFrame, players: DataFrame, draws: DataFrame, n_players: int = 3) -> DataFrame:
    """New findings under the draws of a table; candidates are tried by ``_id``, result and venue."""
    candidates = candidate_lines(facts).withColumn("place", F.struct("_id", "player_win_lose", "venue", "cand_key"))
    return find_firsts(candidates, facts, players, stated_draws(draws), n_players)
