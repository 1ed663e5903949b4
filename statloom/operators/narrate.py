"""Word a finding (a list of predicates that one player was the first to meet) as an English sentence.

Each attribute has a phrase in one of three tables: what the player did, who
the player is, and which game it was.  A finding's predicates are looked up
there one by one, in their own order, and the phrases of each table are listed
in that table's place of the sentence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases by attribute; ``#`` stands for the bound.  A final ``~`` takes an s unless the bound is 1.
LINE = {
    "pts": "# point~", "fg": "# field goal~", "fg3": "# three~", "ft": "# free throw~", "trb": "# rebound~",
    "orb": "# offensive rebound~", "drb": "# defensive rebound~", "ast": "# assist~", "stl": "# steal~", "blk": "# block~",
    "fga": "# shot~ taken", "fg3a": "# three~ tried", "fta": "# free throw~ tried", "tov": "# turnover~", "pf": "# foul~",
    "mp": "# minute~", "fg_pct": "# of field goals made", "fg3_pct": "# of threes made", "ft_pct": "# of free throws made",
    "efg_pct": "# effective shooting", "ts_pct": "# true shooting", "double_double": "a double-double",
    "triple_double": "a triple-double",
}
PERSON = {
    "team_id": "on the #", "first_name": "first name #", "last_name": "last name #", "height": "# inches tall",
    "weight": "# pounds", "birth_city": "born in #", "birth_state": "born in #", "birth_country": "born in #",
    "birth_month": "born in #", "birth_date": "born on #", "birth_year": "birth year #", "draft_round": "drafted in round #",
    "draft_year": "draft year #", "dominant_hand": "shooting hand #", "age_at_time_of_game": "# years old",
}
GAME = {
    "opp_team_id": "against #", "game_month": "in #", "game_date": "on #", "game_day_of_week": "on a #", "overtime": "ended #",
    "venue": "at #", "game_location": "in #", "player_home_away": "#", "player_win_lose": "ending in a #",
}
#: Values that read better in other words.
VALUES = {"home": "at home", "away": "away from home", "REG": "in regulation"}


def table_of(words: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in words.items() for x in pair])


def team_name_lookup(team_names: DataFrame) -> DataFrame:
    """``team_id, team_name``: per code, the name with the greatest ``last_season`` (ties: smallest name)."""
    newest = Window.partitionBy("team_id").orderBy(F.desc("last_season"), F.asc("team_name"))
    return (team_names.withColumn("__place", F.row_number().over(newest)).where("__place = 1")
                      .select("team_id", "team_name"))


def bound_text(predicate: Column) -> Column:
    """The bound with its direction: ``25+``, ``at most 3``, ``no`` for at most 0, ``55%+`` for a ratio."""
    value = F.coalesce(F.try_element_at(table_of(VALUES), predicate["value"]), predicate["value"])
    percent = F.concat(F.floor(predicate["value"].try_cast("decimal(20,4)") * 100).cast("string"), F.lit("%"))
    value = F.when(predicate["stat_name"].endswith("_pct"), F.coalesce(percent, value)).otherwise(value)
    return (F.when(predicate["operator"].isin(">=", ">"), F.concat(value, F.lit("+")))
             .when(predicate["operator"].isin("<=", "<") & (predicate["value"] == "0"), F.lit("no"))
             .when(predicate["operator"].isin("<=", "<"), F.concat(F.lit("at most "), value)).otherwise(value))


def phrases(stats: Column, words: dict[str, str]) -> Column:
    """The phrases of a finding's predicates that the table has, in the finding's order."""
    def phrase(predicate: Column) -> Column:
        text = F.try_element_at(table_of(words), predicate["stat_name"])
        text = F.replace(text, F.lit("~"), F.when(predicate["value"] == "1", F.lit("")).otherwise(F.lit("s")))
        undrafted = (predicate["stat_name"] == "draft_round") & (predicate["value"] == "0")
        return F.when(undrafted & text.isNotNull(), F.lit("never drafted")).otherwise(
            F.replace(text, F.lit("#"), bound_text(predicate)))
    return F.array_compact(F.transform(stats, phrase))


def listed(items: Column) -> Column:
    """``a``; ``a and b``; ``a, b and c``."""
    start = F.array_join(F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(1))), ", ")
    return F.when(F.size(items) < 2, start).otherwise(F.concat(start, F.lit(" and "), F.element_at(items, -1)))


def bound_of(stats: Column, stat: str) -> Column:
    """The bound of the first predicate on an attribute, null if there is none."""
    return F.get(F.filter(stats, lambda p: p["stat_name"] == stat), F.lit(0))["value"]


def sentence(stats: Column, name: Column, game_type: Column) -> Column:
    """The sentence of one finding; team codes in ``stats`` are names already."""
    line, person, game = (phrases(stats, words) for words in (LINE, PERSON, GAME))
    deed = F.when(F.size(line) > 0, F.concat(F.lit("With "), listed(line), F.lit(" in a "))).otherwise(F.lit("By playing in a "))
    kind = F.concat(F.lower(F.coalesce(game_type, F.lit("league"))), F.lit(" game, "))
    where = F.when(F.size(game) > 0, F.concat(F.array_join(game, ", "), F.lit(", "))).otherwise(F.lit(""))
    who = F.when(F.size(person) > 0, F.concat(F.lit(": "), F.array_join(person, ", "))).otherwise(F.lit(""))
    since = bound_of(stats, "season")
    return F.concat(deed, kind, where, F.coalesce(name, F.lit("this player")), F.lit(" did what no other player had"), who,
                    F.lit("."), F.coalesce(F.concat(F.lit(" Counted since "), since, F.lit(".")), F.lit("")))


def narrate_findings(findings: DataFrame, team_names: DataFrame,
                     players: DataFrame | None = None, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """``keep`` columns plus ``sentence`` for each finding.

    The player's name is the finding's ``player_name``, else the person's
    ``name`` from ``players``.  Team codes are worded by the team's newest
    name; a code without one stays as it is.
    """
    rows = findings.select(*keep, *[c for c in ("player_id", "player_name", "game_type", "stats") if c not in keep])
    if players is None:
        rows = rows.withColumn("__person", F.lit(None).cast("string"))
    else:
        rows = rows.join(players.select("player_id", F.col("name").alias("__person")), "player_id", "left")
    names = team_name_lookup(team_names)
    for stat in ("team_id", "opp_team_id"):
        rows = rows.withColumn(f"__{stat}", bound_of(F.col("stats"), stat)).join(
            names.select(F.col("team_id").alias(f"__{stat}"), F.col("team_name").alias(f"__{stat}_name")), f"__{stat}", "left")
    named = F.transform("stats", lambda p: p.withField("value", F.coalesce(
        F.when(p["stat_name"] == "team_id", F.col("__team_id_name"))
         .when(p["stat_name"] == "opp_team_id", F.col("__opp_team_id_name")), p["value"])))
    return rows.select(*keep, sentence(named, F.coalesce("player_name", "__person"), F.col("game_type")).alias("sentence"))
