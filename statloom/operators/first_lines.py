"""Lines that were the first of their kind under a draw: no comparable line met their bounds before.

Comparable are lines of the same game type that agree in all attributes that must be equal.  A line that an earlier one equals
or exceeds in every other drawn attribute can't be a first, and isn't needed to rule others out: whatever it meets, the
earlier one meets too.  So each part of the lines is reduced to its unbeaten ones, which are few, before any two parts meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.catalogue import FLAG_STATS, NUMERIC_STATS, Attribute

Draw = Sequence[Attribute]

#: Numbers are compared as whole multiples of 1 / SCALE; facts have four decimal places at most.
SCALE = 10_000

#: Lines that a task reduces together.
BLOCK = 100_000

#: The strongest lines of a group, each tried on all open lines at once before the others are compared in pairs.
TRIED_AT_ONCE = 64

#: Open lines that are compared with others at once.
COMPARED_AT_ONCE = 256

#: Parts that the unbeaten lines of a draw are dealt to, by what must be equal, and parts of the lines that are merged first.
KEY_PARTS, MERGED_FIRST = 32, 12


def drawn_values(draws: Sequence[Draw]) -> list[Column]:
    """The drawn attributes of facts as ``v_<name>``; numbers and flags are multiplied by ``SCALE``."""
    values = []
    for stat in sorted({a.stat for draw in draws for a in draw}):
        value = F.col(stat)
        if stat in FLAG_STATS:
            value = value.cast("int")
        if stat in FLAG_STATS | NUMERIC_STATS:
            value = F.rint(value.cast("double") * SCALE)
        values.append(value.alias(f"v_{stat}"))
    return values


def suits(a: Attribute, value: np.ndarray) -> np.ndarray:
    """Whether lines with these values, none of them null, can be bounded by an attribute."""
    if a.stat == "mp":
        return value >= 5 * SCALE
    if a.only_true or (a.stat in NUMERIC_STATS and not a.allow_zero):
        return value != 0
    return np.ones(len(value), dtype=bool)


def bound(a: Attribute, value: np.ndarray) -> np.ndarray:
    """Values as bounds: down to a multiple of the attribute's step, or up to the next one above."""
    if not a.rounding:
        return value
    step = round(float(a.step) * SCALE)
    return (np.trunc(value / step) + (a.rounding == "up")) * step


def ranged(draw: Draw) -> list[Attribute]:
    return [a for a in draw if a.test != "="]


def equal(draw: Draw) -> list[Attribute]:
    return [a for a in draw if a.test == "="]


def groups_of(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A number for each row that only rows with the same numbers in all ``columns`` share."""
    group = np.zeros(len(columns[0]), dtype=np.int64)
    for codes in columns:
        group = pd.factorize(group * (int(codes.max(initial=0)) + 2) + codes + 1)[0]
    return group


def blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in blocks of at least ``rows``, but for the last."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


class Lines:
    """Lines under one draw, strongest and earliest first within each group; larger ``reached`` values are stronger."""

    def __init__(self, group: np.ndarray, reached: Sequence[np.ndarray], day: np.ndarray, player: np.ndarray,
                 wanted: np.ndarray) -> None:
        strength = np.zeros(len(group))
        for column in (*reached, -day.astype(float)):
            strength += column / (np.ptp(column) or 1) if len(column) else column
        self.order = np.lexsort((day, -strength, group))
        self.group, self.day, self.player, self.wanted = (x[self.order] for x in (group, day, player, wanted))
        self.reached = [column[self.order] for column in reached]

    def reaches(self, other: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Whether ``other`` lines stand before ``own`` ones, reach as much and aren't from a later day."""
        met = (self.day[other] <= self.day[own]) & (self.group[other] == self.group[own]) & (other < own)
        for column in self.reached:
            met &= column[other] >= column[own]
        return met

    def replaces(self, other: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Whether ``other`` lines that reach as much count against the same lines, and against ``own`` ones that could be firsts."""
        return (self.day[other] < self.day[own]) | (~self.wanted[own] & (self.player[other] == self.player[own]))

    def beaten(self, others: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Whether one of ``others`` replaces each of ``own``, or two players' lines of the same day do so together.

        A line counts against every player but its own, so the lines of two players count against all.
        """
        reached = self.reaches(others[None, :], own[:, None])
        players = self.player[others]
        least, greatest = np.where(reached, players, players.max()).min(axis=1), np.where(reached, players, players.min()).max(axis=1)
        return (least < greatest) | (reached & self.replaces(others[None, :], own[:, None])).any(axis=1)

    def rules_out(self, other: np.ndarray, own: np.ndarray, least: Sequence[np.ndarray]) -> np.ndarray:
        """Whether ``other`` lines met the bounds of ``own`` ones on an earlier day, or for another player on the same day."""
        met = (self.day[other] < self.day[own]) | ((self.day[other] == self.day[own]) & (self.player[other] != self.player[own]))
        for column, bounds in zip(self.reached, least):
            met &= column[other] >= bounds[own]
        return met & (self.group[other] == self.group[own])

    def any_of(self, test, others: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each of ``own``, whether the test holds for any of ``others``; both are ascending places."""
        found = np.zeros(len(own), dtype=bool)
        groups = self.group[others]
        for start in range(0, len(own), COMPARED_AT_ONCE):
            some = own[start:start + COMPARED_AT_ONCE]
            near = others[np.searchsorted(groups, self.group[some[0]]):np.searchsorted(groups, self.group[some[-1]], "right")]
            found[start:start + len(some)] = test(near[None, :], some[:, None]).any(axis=1)
        return found

    def unbeaten(self, tried_at_once: int) -> np.ndarray:
        """Ascending places of the lines that no other line beats."""
        begin = np.searchsorted(self.group, self.group)
        left, kept = np.arange(len(self.group)), []
        rival = np.full(len(left), -1)  # place of a line of the same day that reaches as much
        for step in range(tried_at_once):
            other = begin[left] + step
            passed = other >= left
            kept.append(left[passed])
            left, other, rival = left[~passed], other[~passed], rival[~passed]
            reached = self.reaches(other, left)
            together = (rival >= 0) & (self.player[rival] != self.player[other])
            stays = ~(reached & (together | self.replaces(other, left)))
            left, rival = left[stays], np.where(reached & (rival < 0), other, rival)[stays]
        left = np.sort(np.concatenate([*kept, left]))
        best, n = np.empty_like(left), 0  # whatever beats a line stands before it, so it is known by then
        for start in range(0, len(left), COMPARED_AT_ONCE):
            some = left[start:start + COMPARED_AT_ONCE]
            near = best[np.searchsorted(self.group[best[:n]], self.group[some[0]]):n]
            some = some[~self.beaten(np.concatenate([near, some]), some)]
            best[n:n + len(some)] = some
            n += len(some)
        return best[:n]


def reduced(lines: pd.DataFrame, draws: Mapping[int, Draw], tried_at_once: int) -> Iterator[pd.DataFrame]:
    """The unbeaten ones of ``lines`` under each draw: ``e<i>`` must be equal, larger ``r<i>`` are stronger."""
    codes = {name: pd.factorize(lines[name])[0] for name in lines.columns
             if name in {"game_type", "player_id"} | {f"v_{a.stat}" for draw in draws.values() for a in equal(draw)}}
    numbers = {name: lines[name].to_numpy(dtype=float) for name in lines.columns
               if name in {f"v_{a.stat}" for draw in draws.values() for a in draw if a.stat in NUMERIC_STATS | FLAG_STATS}}
    day, asked = lines["day"].to_numpy(), lines["wanted"].to_numpy(dtype=bool)
    for number, draw in draws.items():
        known = np.ones(len(lines), dtype=bool)
        for a in draw:
            known &= codes[f"v_{a.stat}"] >= 0 if a.test == "=" else ~np.isnan(numbers[f"v_{a.stat}"])
        known = np.flatnonzero(known)
        sides = [numbers[f"v_{a.stat}"][known] * (1 if a.test == ">=" else -1) for a in ranged(draw)]
        group = groups_of([codes["game_type"][known], *[codes[f"v_{a.stat}"][known] for a in equal(draw)]])
        wanted = asked[known]
        for a in draw:
            if a.stat in NUMERIC_STATS | FLAG_STATS:
                wanted = wanted & suits(a, numbers[f"v_{a.stat}"][known])
        under = Lines(group, sides, day[known], codes["player_id"][known], wanted)
        places = under.order[under.unbeaten(tried_at_once)]
        rows = lines.iloc[known[places]]
        yield pd.DataFrame({"draw_no": number, "day": rows["day"], "line": rows["line"], "wanted": wanted[places],
                            "player_id": rows["player_id"], "game_type": rows["game_type"]}
                           | {f"e{i}": rows[f"v_{a.stat}"].astype(str) for i, a in enumerate(equal(draw))}
                           | {f"r{i}": side[places] for i, side in enumerate(sides)})


def as_lines(rows: pd.DataFrame, draw: Draw) -> Lines:
    """Rows of ``reduced`` under one draw."""
    group = groups_of([pd.factorize(rows[name])[0] for name in ["game_type", *[f"e{i}" for i in range(len(equal(draw)))]]])
    return Lines(group, [rows[f"r{i}"].to_numpy() for i in range(len(ranged(draw)))], rows["day"].to_numpy(),
                 pd.factorize(rows["player_id"])[0], rows["wanted"].to_numpy(dtype=bool))


def firsts_of_draws(lines: DataFrame, draws: Mapping[int, Draw], block: int = BLOCK,
                    tried_at_once: int = TRIED_AT_ONCE) -> DataFrame:
    """``draw_no, day, line, player_id`` of the wanted lines that were firsts under one of the draws.

    ``lines`` has ``day``, ``line`` (anything that names it), ``wanted``, ``player_id``, ``game_type`` and the values of
    ``drawn_values``.  A line counts against those of later days, and against other players' of the same day.
    """
    keys = ["game_type", *[f"e{i}" for i in range(max(len(equal(draw)) for draw in draws.values()))]]
    sides = [f"r{i}" for i in range(max(len(ranged(draw)) for draw in draws.values()))]
    name_type = lines.schema["line"].dataType.simpleString()
    row_type = ", ".join(["draw_no int", "day int", f"line {name_type}", "wanted boolean", "player_id string",
                          *[f"{key} string" for key in keys], *[f"{side} double" for side in sides]])
    columns = [column.split()[0] for column in row_type.split(", ")]

    def as_row_type(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.reindex(columns=columns).astype({key: object for key in keys})  # keys that a draw lacks are all null

    def reduce_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lines in blocks(batches, block):
            for rows in reduced(lines, draws, tried_at_once):
                yield as_row_type(rows)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        under = as_lines(rows, draws[rows["draw_no"].iat[0]])
        return as_row_type(rows.iloc[under.order[under.unbeaten(tried_at_once)]])

    def firsts(rows: pd.DataFrame) -> pd.DataFrame:
        draw = draws[rows["draw_no"].iat[0]]
        under = as_lines(rows, draw)
        unbeaten = under.unbeaten(tried_at_once)
        own = unbeaten[under.wanted[unbeaten]]
        least = [bound(a, column) if a.test == ">=" else -bound(a, -column) for a, column in zip(ranged(draw), under.reached)]
        ruled_out = under.any_of(lambda other, own: under.rules_out(other, own, least), unbeaten, own)
        return as_row_type(rows.iloc[under.order[own[~ruled_out]]])[["draw_no", "day", "line", "player_id"]]

    drawn = sorted({f"v_{a.stat}" for draw in draws.values() for a in draw})
    narrow = lines.select("day", "line", "wanted", "player_id", "game_type", *drawn)
    found = (narrow.mapInPandas(reduce_blocks, row_type).withColumn("part", F.spark_partition_id() % MERGED_FIRST)
             .withColumn("key_part", F.pmod(F.hash(*keys), F.lit(KEY_PARTS))))
    found = found.groupBy("draw_no", "key_part", "part").applyInPandas(merge, row_type)
    return (found.groupBy("draw_no", F.pmod(F.hash(*keys), F.lit(KEY_PARTS)))
            .applyInPandas(firsts, f"draw_no int, day int, line {name_type}, player_id string"))
