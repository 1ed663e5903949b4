"""Column expressions that normalise values of whole tables.

Each function returns a ``Column`` (or a struct of columns) built only from
Spark's own SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name parts the display-name splitter recognises (case-sensitive).
NAME_SUFFIXES = ["Jr.", "Sr.", "II", "III", "IV"]
LAST_NAME_PREFIXES = ["Del", "Van", "Da"]

# English labels used in the derived calendar attributes.
MONTH_PATTERN = "MMMM"
WEEKDAY_PATTERN = "EEEE"

MILESTONE_MEASURES = ["pts", "trb", "ast", "stl", "blk"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: Column, den: Column, scale: int = 3, precision: int = 5) -> Column:
    """``num / den`` in decimal arithmetic, rounded half-up; null when ``den`` is 0 or null."""
    n = num.cast("decimal(20,4)")
    d = den.cast("decimal(20,4)")
    return F.round(F.try_divide(n, F.nullif(d, F.lit(0).cast("decimal(20,4)"))), scale) \
        .cast(f"decimal({precision},{scale})")


def true_shooting(pts: Column, fga: Column, fta: Column) -> Column:
    """``pts / (2 (fga + 0.44 fta))``, the standard true-shooting ratio."""
    den = F.lit(2) * (fga.cast("decimal(20,4)") + F.lit(0.44).cast("decimal(4,2)") * fta.cast("decimal(20,4)"))
    return exact_ratio(pts, den)


def effective_fg(fg: Column, fg3: Column, fga: Column) -> Column:
    """``(fg + 0.5 fg3) / fga``, the effective field-goal ratio."""
    num = fg.cast("decimal(20,4)") + F.lit(0.5).cast("decimal(2,1)") * fg3.cast("decimal(20,4)")
    return exact_ratio(num, fga)


def month_day_label(date: Column) -> Column:
    """Label like ``January 5`` (English month name, day without padding); null for a null date."""
    return F.concat(F.date_format(date, MONTH_PATTERN), F.lit(" "), F.dayofmonth(date).cast("string"))


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age); null if either is null."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def count_at_least(cols: Sequence[str | Column], threshold: int) -> Column:
    """How many of ``cols`` are at least ``threshold``; nulls never count."""
    return sum((F.when(col_of(c) >= threshold, 1).otherwise(0) for c in cols), F.lit(0))


def milestone_flags(cols: Sequence[str] = MILESTONE_MEASURES, threshold: int = 10) -> tuple[Column, Column]:
    """(double, triple): at least two / three of ``cols`` reach ``threshold``."""
    hits = count_at_least(cols, threshold)
    return hits >= 2, hits >= 3


def split_person_name(name: Column) -> Column:
    """Split a display name into ``first, middle, last, suffix`` (empty strings when absent).

    The name is trimmed and split on single spaces.  A final suffix word is
    removed; of the rest, one word is a first name; otherwise the last word is
    the last name, joined with a preceding prefix word when that is
    second-to-last; the first remaining word is the first name unless it was
    taken into the last name; the words between form the middle name.
    """
    words = F.split(F.trim(name), " ")
    n = F.size(words)
    has_suffix = F.element_at(words, -1).isin(NAME_SUFFIXES)
    suffix = F.when(has_suffix, F.element_at(words, -1)).otherwise(F.lit(""))
    rest = F.when(has_suffix, F.slice(words, 1, n - 1)).otherwise(words)
    m = F.size(rest)
    prefixed = (m >= 2) & F.element_at(rest, F.greatest(m - 1, F.lit(1))).isin(LAST_NAME_PREFIXES)
    last = (F.when(m <= 1, F.lit(""))
            .when(prefixed, F.concat_ws(" ", F.element_at(rest, m - 1), F.element_at(rest, m)))
            .otherwise(F.element_at(rest, m)))
    # Words left for first and middle: all but the last one or two.
    head_len = F.when(m <= 1, m).when(prefixed, m - 2).otherwise(m - 1)
    head = F.slice(rest, 1, F.greatest(head_len, F.lit(0)))
    first = F.when(F.size(head) >= 1, F.element_at(head, 1)).otherwise(F.lit(""))
    middle = F.when(F.size(head) >= 2, F.array_join(F.slice(head, 2, F.size(head) - 1), " ")).otherwise(F.lit(""))
    return F.struct(first.alias("first"), middle.alias("middle"), last.alias("last"), suffix.alias("suffix"))


def quantize(value: Column, step: str, direction: str) -> Column:
    """Round ``value`` to a multiple of ``step`` in decimal arithmetic.

    ``down`` truncates to the multiple at or below (toward zero); ``up`` is that
    multiple plus one whole step, even when ``value`` already is a multiple.
    """
    s = F.lit(step).cast("decimal(10,4)")
    v = value.cast("decimal(20,4)")
    q = v / s
    down = (F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)) * s).cast("decimal(20,4)")
    if direction == "down":
        return down
    if direction == "up":
        return down + s
    raise ValueError(f"unknown rounding direction {direction!r}")


def decimal_text(value: Column) -> Column:
    """Decimal text without padding: ``30.00`` becomes ``30``, ``0.450`` becomes ``0.45``."""
    s = value.cast("string")
    trimmed = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.when(s.contains("."), F.regexp_replace(trimmed, r"\.$", "")).otherwise(s)


def predicate_field(stats: Column, name: str, field: str = "value") -> Column:
    """``field`` of the first predicate named ``name`` in a predicate array; null when none."""
    return F.get(F.filter(stats, lambda s: s["stat_name"] == F.lit(name)), 0)[field]


def strip_dots(c: Column) -> Column:
    return F.replace(c, F.lit("."), F.lit(""))


def parse_listed_date(text: Column) -> Column:
    """Parse ``Tue, Oct 22, 2024`` or ``Jan 19, 2025`` into a date; null when unparsable."""
    cleaned = F.trim(F.regexp_replace(text, r"^\s*[A-Za-z]{3},\s*", ""))
    cleaned = F.regexp_replace(cleaned, r"\s+", " ")
    return F.to_date(F.try_to_timestamp(cleaned, F.lit("MMM d, yyyy")))
