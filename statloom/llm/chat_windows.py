"""Conversations as training text: windows of whole turns within a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that the marks of a turn take, and bytes of text that count as one token: a cautious estimate, since
#: tokenizers with some 50,000 entries give 2.5 to 4.5 bytes a token.
MARKS, BYTES = 4, 2


def escape(text: Column) -> Column:
    """Text in which no control string is left: every ``<|`` gets a backslash, and so does one that has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: backslashes and line breaks, too, are written with a backslash."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """The role that ``escape_role`` was given."""
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\")))


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format each conversation as one or more windows of at most ``budget`` estimated tokens.

    Turns (``conv_id, turn, role, text``) are taken by ``turn``, ties by role and text; null roles and texts are
    empty.  A turn counts its bytes by two and its marks.  Running totals of these tokens cut a conversation into
    runs of whole turns; a turn that fills half a run stands alone, and only such a turn can exceed the budget.
    Each later window begins with the system turn, if the conversation starts with one, and with the turns of the
    last ``history`` tokens before it.

    Columns: ``conv_id, first_turn`` (place of the first new turn, from 1), ``formatted, n_repeated`` (turns that
    earlier windows have had), ``loss`` (``start, length`` in code points, start from 1, of each new assistant
    text).  A repeated text is never under the loss.  No rows give no rows.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    rows = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(by_turn)).withColumn("head", head)
            .withColumn("body", escape(F.col("text"))).withColumn("whole", F.concat("head", "body", F.lit(END)))
            .withColumn("tokens", F.ceil(F.octet_length("body") / BYTES) + MARKS))
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    system = F.first(F.when(leads, F.struct("whole", "tokens")))
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("system", system.over(whole))
            .withColumn("run", F.greatest(F.lit(budget) - history - F.coalesce("system.tokens", F.lit(0)),
                                          F.lit(history)) / 2)
            .withColumn("cost", F.when(leads, 1).otherwise(F.col("tokens")))
            .withColumn("long", (F.col("cost") > F.col("run")).cast("int"))
            .withColumn("from", F.coalesce(F.sum("cost").over(before), F.lit(0)))
            .withColumn("chars", F.coalesce(F.sum(F.char_length("whole")).over(before), F.lit(0)))
            .withColumn("longs", F.coalesce(F.sum("long").over(before), F.lit(0)))
            .withColumn("cell", F.floor((F.col("from") + F.col("cost")) / F.col("run"))))
    recent = Window.partitionBy("conv_id").orderBy("from").rangeBetween(-history, -1)
    rows = rows.withColumn("earlier", F.collect_list(F.when(~leads, F.col("whole"))).over(recent))
    new = F.struct("place", "chars", "whole", (F.col("role") == "assistant").alias("learned"),
                   F.char_length("head").alias("skip"), F.char_length("body").alias("length"))
    windows = (rows.groupBy("conv_id", "cell", "longs", "long")
               .agg(F.sort_array(F.collect_list(new)).alias("new"), F.min_by("earlier", "place").alias("earlier"),
                    F.min_by("system", "place").alias("system"))
               .withColumn("first_turn", F.col("new")[0]["place"])
               .withColumn("repeated", F.when(F.col("first_turn") == 1, F.array().cast("array<string>")).otherwise(
                   F.concat(F.array_compact(F.array("system.whole")), "earlier")))
               .withColumn("lead", F.array_join("repeated", "")))
    shift = F.char_length("lead") + 1 - F.col("new")[0]["chars"]
    return windows.select(
        "conv_id", "first_turn", F.concat("lead", F.array_join(F.transform("new", lambda t: t["whole"]), "")).alias("formatted"),
        F.size("repeated").alias("n_repeated"),
        F.transform(F.filter("new", lambda t: t["learned"]),
                    lambda t: F.struct((t["chars"] + t["skip"] + shift).alias("start"),
                                       t["length"].alias("length"))).alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``conv_id, turns`` (array of ``role, text``), ``learned`` (text under the loss)."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    body = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turn = lambda part: F.struct(
        unescape_role(F.substring_index(F.substring(part, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"^[^\n]*\n", "")).alias("text"))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"], s["length"]))), "")
    read = windows.select("conv_id", F.struct("first_turn", F.transform(body, turn).alias("turns"),
                                              learned.alias("learned")).alias("window"))
    return (read.groupBy("conv_id").agg(F.sort_array(F.collect_list("window")).alias("windows"))
            .select("conv_id", F.flatten("windows.turns").alias("turns"), F.array_join("windows.learned", "").alias("learned")))
