"""General DataFrame operators parameterised by column names.

They take and return DataFrames and leave the physical strategy, such as which
side of a join to broadcast, to Catalyst and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import col_of

COMPARATORS = {
    "=": lambda a, b: a == b,
    "<>": lambda a, b: a != b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
}


# -- filters ---------------------------------------------------------------

def filter_pattern(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is ``LIKE`` any of ``patterns`` (case-sensitive)."""
    return df.where(reduce(lambda a, b: a | b, [F.col(col).like(p) for p in patterns]))


def filter_membership(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def comparison(col: str | Column, op: str, value) -> Column:
    if op not in COMPARATORS:
        raise ValueError(f"unsupported operator {op!r}")
    return COMPARATORS[op](col_of(col), F.lit(value))


def filter_conjunction(df: DataFrame, predicates: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Rows meeting every ``(column, operator, value)``; a null value meets none."""
    if not predicates:
        return df
    cond = reduce(lambda a, b: a & b, [comparison(c, op, v) for c, op, v in predicates])
    return df.where(F.coalesce(cond, F.lit(False)))


# -- reshaping -------------------------------------------------------------

def unpivot_sides(df: DataFrame, keep: Sequence[str], sides: Sequence[dict[str, str]],
                  labels: Sequence[str], label_col: str = "side") -> DataFrame:
    """One row per side of a two-sided event in a single scan.

    ``sides[i]`` maps output column names to input columns for side ``i``.
    """
    structs = [F.struct(F.lit(label).alias(label_col),
                        *[F.col(src).alias(dst) for dst, src in side.items()])
               for side, label in zip(sides, labels)]
    return df.select(*keep, F.inline(F.array(*structs)))


# -- joins -----------------------------------------------------------------

def join_with_fallback(df: DataFrame, primary: DataFrame, fallback: DataFrame, key: str,
                       col: str, out: str | None = None) -> DataFrame:
    """Attach ``col`` from ``primary`` by ``key``, falling back to ``fallback``."""
    p = primary.select(key, F.col(col).alias("__p"))
    f = fallback.select(key, F.col(col).alias("__f"))
    return (df.join(p, key, "left").join(f, key, "left")
              .withColumn(out or col, F.coalesce("__p", "__f")).drop("__p", "__f"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def anti_join_new_rows(df: DataFrame, existing: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Whole rows of ``df`` whose key is not in ``existing``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(existing.select(*keys).distinct(), keys, "left_anti")


def lookup_with_default(df: DataFrame, col: str, lookup: DataFrame, key: str, value: str, out: str,
                        default=None) -> DataFrame:
    """Add ``out``: what ``lookup`` has for ``col`` (the least value per key), or ``default``."""
    values = lookup.groupBy(F.col(key).alias("__key")).agg(F.min(value).alias("__value"))
    return (df.join(values, F.col(col) == F.col("__key"), "left")
              .withColumn(out, F.coalesce("__value", F.lit(default))).drop("__key", "__value"))


def flag_existing(df: DataFrame, target: DataFrame, key: str, out: str = "exists") -> DataFrame:
    """Add ``out``: whether ``target`` holds the row's ``key``."""
    keys = target.select(F.col(key).alias("__key")).distinct()
    return df.join(keys, F.col(key) == F.col("__key"), "left").withColumn(out, F.col("__key").isNotNull()).drop("__key")


# -- aggregates ------------------------------------------------------------

def outcome_counts(win: Column, loss: Column) -> list[Column]:
    """wins, losses, games and win_pct (3 places) of grouped outcome flags."""
    wins = F.count_if(win).cast("bigint")
    losses = F.count_if(loss).cast("bigint")
    games = wins + losses
    pct = F.round(F.try_divide(wins.cast("decimal(20,0)"), games.cast("decimal(20,0)")), 3).cast("decimal(4,3)")
    return [wins.alias("wins"), losses.alias("losses"), games.alias("games"), pct.alias("win_pct")]


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Row count and whole-row duplicates (nulls compare equal) as one row."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  (F.count(F.lit(1)) - F.count_distinct(packed)).cast("bigint").alias("duplicates"))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each identical row; nulls compare equal."""
    return df.dropDuplicates()


# -- windows ---------------------------------------------------------------

def rank_within_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``key`` under ``order`` (the newest when ordered by date descending)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def best_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the greatest under ``order``, then the greatest whole row.

    A max over a struct, so many copies of one key are reduced map-side.
    """
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in df.columns]).alias("__row"))
    return df.groupBy(key).agg(F.max(packed).alias("__b")).select("__b.__row.*")


def running_total(df: DataFrame, key: Sequence[str], order: str, measure: str, out: str) -> DataFrame:
    """Cumulative sum with a RANGE frame: rows sharing ``order`` share the value."""
    w = Window.partitionBy(*key).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w))


def ordinal(col: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``labels``; ``len(labels) + 1`` for anything else."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col_of(col))
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(len(labels) + 1)).cast("int")


def seeded_order(key: str | Column, seed: int | str) -> Column:
    """A reproducible pseudo-random sort key, independent of partitioning."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), col_of(key).cast("string")))


def union_main_staging(main: DataFrame, staging: DataFrame, flag: str | None = None) -> DataFrame:
    """``UNION ALL`` by name; optionally tags each row with a ``flag`` column (true = staged)."""
    if flag:
        main = main.withColumn(flag, F.lit(False))
        staging = staging.withColumn(flag, F.lit(True))
    return main.unionByName(staging)
