"""The tree of shared conversation beginnings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import materialize

#: A run of turns is the sum of each turn's number times a power of its place, modulo these primes.
PRIMES = (2**31 - 1, 2**31 - 19)
NODE = ["depth", *(f"after_{i}" for i in range(len(PRIMES)))]
#: Conversations whose ids are joined to one text before it is hashed.
TOGETHER = 4096
NOTHING = hashlib.sha256().hexdigest()


def power(base: int, exponent: Column, prime: int, digit: int = 6) -> Column:
    """``base ** exponent % prime`` for exponents below 2 ** 30, from tables of ``2 ** digit`` powers."""
    result = F.lit(1).cast("long")
    for shift in range(0, 30, digit):
        table = ", ".join(f"{pow(base, n << shift, prime)}L" for n in range(1 << digit))
        result = result * F.get(F.expr(f"array({table})"), F.shiftright(exponent, shift).bitwiseAND(F.lit((1 << digit) - 1))) % prime
    return result


def turn_products(turns: DataFrame, multiplier: int, stretch: int = 1000) -> DataFrame:
    """Every turn with the product of the turns before it and of those up to it, without its text.

    Columns: ``conv_id, place`` (from 0), ``size`` (code points), ``chars`` (those up to here), ``before_i, after_i``
    (products), ``reference_0, reference_1`` (120 bits of a SHA-256 digest of role and text).  Long conversations are cut into stretches of
    ``stretch`` turn numbers, whose products are then put together.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)
    cut = ["conv_id", "stretch"]
    order = Window.partitionBy(*cut).orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-(1 << 62))))
            .withColumn("place", (F.row_number().over(order) - 1).cast("long"))
            .withColumn("size", F.char_length("text").cast("long")).withColumn("chars", F.sum("size").over(so_far))
            .withColumn("digest", digest))
    for i in (0, 1):
        rows = rows.withColumn(f"reference_{i}", F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("long"))
    for i, prime in enumerate(PRIMES):
        rows = (rows.withColumn(f"term_{i}", F.col(f"reference_{i}") % prime * power(multiplier, F.col("place"), prime) % prime)
                .withColumn(f"sum_{i}", F.sum(f"term_{i}").over(so_far)))
    rows = materialize(rows.drop("turn", "role", "text", "digest"), "turn-products")

    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    stretches = (rows.groupBy(*cut).agg(F.count("*").alias("n"), F.sum("size").alias("whole"),
                                        *(F.sum(f"term_{i}").alias(f"whole_{i}") for i in range(len(PRIMES))))
                 .withColumn("start", total("n")).withColumn("start_chars", total("whole")))
    for i, prime in enumerate(PRIMES):
        stretches = (stretches.withColumn(f"power_{i}", power(multiplier, F.col("start"), prime))
                     .withColumn(f"whole_{i}", F.col(f"whole_{i}") % prime * F.col(f"power_{i}") % prime)
                     .withColumn(f"start_{i}", total(f"whole_{i}")))
    upto = lambda i, part: (F.col(f"start_{i}") + part % PRIMES[i] * F.col(f"power_{i}")) % PRIMES[i]
    return materialize(rows.join(stretches, cut).select(
        "conv_id", (F.col("start") + F.col("place")).alias("place"), "size", (F.col("start_chars") + F.col("chars")).alias("chars"),
        *(upto(i, F.col(f"sum_{i}") - F.col(f"term_{i}")).alias(f"before_{i}") for i in range(len(PRIMES))),
        *(upto(i, F.col(f"sum_{i}")).alias(f"after_{i}") for i in range(len(PRIMES))), "reference_0", "reference_1"), "own-turns")


def rebuilt_turns(own: DataFrame, forks: DataFrame, multiplier: int) -> DataFrame:
    """The turns of forked conversations with their products, which follow from those of the two parts.

    Columns as of ``turn_products``, with ``depth`` (from 1; a row of depth 0 begins each conversation) for ``place``, and
    the conversation's ``length`` and ``total`` code points.
    """
    numbers = range(len(PRIMES))
    ends = own.groupBy("conv_id").agg(F.count("*").alias("n_own"), F.sum("size").alias("own_chars"))
    plan = (ends.join(forks.select("conv_id", "base_id", "n_head").where("n_head > 0"), "conv_id", "left")
            .join(ends.select(F.col("conv_id").alias("base_id"), F.col("n_own").alias("n_base")), "base_id", "left")
            .withColumn("skipped", F.coalesce("n_head", F.lit(0)).cast("long"))
            .withColumn("head", F.least("skipped", F.coalesce("n_base", F.lit(0)))))
    end = lambda name: own.select(F.col("conv_id").alias(f"{name}_id"), (F.col("place") + 1).alias(f"{name}_place"),
                                  F.col("chars").alias(f"{name}_chars"), *(F.col(f"after_{i}").alias(f"{name}_{i}") for i in numbers))
    head, cut = end("head"), end("cut")
    plan = (plan.join(head, (plan["base_id"] == head["head_id"]) & (plan["head"] == head["head_place"]), "left")
            .join(cut, (plan["conv_id"] == cut["cut_id"]) & (plan["skipped"] == cut["cut_place"]), "left")
            .na.fill(0, [f"{n}_{x}" for n in ("head", "cut") for x in ("chars", *numbers)]))
    left = F.col("n_own") > F.col("skipped")
    plan = materialize(
        plan.withColumn("length", F.col("head") + F.when(left, F.col("n_own") - F.col("skipped")).otherwise(0))
        .withColumn("total", F.col("head_chars") + F.when(left, F.col("own_chars") - F.col("cut_chars")).otherwise(0))
        .drop("head_id", "head_place", "cut_id", "cut_place", "n_own", "n_base", "own_chars"), "forks")

    def moved(i: int, product: str) -> Column:
        """An own product without the turns that the head replaces, moved to where the head ends."""
        back = power(pow(multiplier, -1, PRIMES[i]) if multiplier else 0, F.col("skipped") - F.col("head"), PRIMES[i])
        rest = (F.col(f"{product}_{i}") - F.col(f"cut_{i}") + PRIMES[i]) % PRIMES[i]
        return ((F.col(f"head_{i}") + rest * back) % PRIMES[i]).alias(f"{product}_{i}")

    same = ["size", "reference_0", "reference_1", "length", "total"]
    products = [f"{p}_{i}" for p in ("before", "after") for i in numbers]
    suffix = own.join(plan, "conv_id").where("place >= skipped").select(
        "conv_id", (F.col("head") + F.col("place") - F.col("skipped") + 1).alias("depth"),
        (F.col("head_chars") + F.col("chars") - F.col("cut_chars")).alias("chars"), *same,
        *(moved(i, p) for p in ("before", "after") for i in numbers))
    heads = (own.withColumnRenamed("conv_id", "base_id").join(plan.where("head > 0"), "base_id").where("place < head")
             .select("conv_id", (F.col("place") + 1).alias("depth"), "chars", *same, *products))
    roots = plan.select("conv_id", "length", "total", *(F.lit(0).cast("long").alias(c) for c in
                                                        ("depth", "chars", *same[:3], *products)))
    return suffix.unionByName(heads).unionByName(roots)


def joined_ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending comma-joined ``conv_id`` per node, for groups of any size.

    Ids are joined in chunks, and a task reads the chunks of a node in order, holding one batch of them.
    """
    chunk = F.floor(F.col("conv_id") / TOGETHER)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    chunks = (ends.groupBy(*NODE, chunk.alias("chunk")).agg(F.array_join(ids, ",").alias("ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "chunk"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *now, _, ids in batch[[*NODE, "chunk", "ids"]].itertuples(index=False):
                if now != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    return chunks.mapInPandas(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def turn_tree(turns: DataFrame, forks: DataFrame, multipliers: tuple[int, ...] = (1_000_003, 998_244_353, 777_767_777)) -> DataFrame:
    """The tree of all beginnings of conversations, where some begin with turns of another one.

    ``turns`` has ``conv_id, turn, role, text``, taken by ``turn`` (null first), ties by role and text; null roles and
    texts are empty, rows without ``conv_id`` belong to no conversation, repeated rows are separate turns.  ``forks`` has
    ``conv_id, base_id, n_head``: the first ``n_head`` turns of a conversation are replaced by as many of the turns that
    the base had itself (all if it has fewer, none if it is absent).  A conversation without such a row is left as it is.

    A node is a distinct sequence of first turns.  Returns ``conv_id`` (the smallest of its members, the conversations that
    begin so), ``depth, parent_conv_id, n_convs`` (members), ``n_children, n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (code points of last texts below it or its own that members repeat) and ``ends_sha256`` (of the ids of the
    members that end there).  No turns give no rows.

    Sequences are compared by products that are put together from those of the parts; no text is rebuilt.  Each group is
    verified: if the last turns of its members differ anywhere, the next multiplier is taken.  What is summed over a
    subtree is counted at the members of a node: each node is charged to its smallest member, which owns all nodes
    from some depth on.
    """
    for multiplier in multipliers:
        rows = materialize(rebuilt_turns(turn_products(turns, multiplier), forks, multiplier), "rebuilt-turns")
        references = [f(f"reference_{i}").alias(f"{name}_{i}") for i in (0, 1) for name, f in (("least", F.min), ("most", F.max))]
        nodes = materialize(
            rows.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
                                    F.min(F.col("chars") - F.col("size")).alias("chars_before"),
                                    *(F.min(f"before_{i}").alias(f"before_{i}") for i in range(len(PRIMES))), *references), "nodes")
        if nodes.where("least_0 <> most_0 or least_1 <> most_1").isEmpty():
            break
    else:
        raise ValueError("no multiplier tells all sequences apart")

    owners = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("owned_from"), F.min("chars_before").alias("repeated"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    members = (rows.join(owners, "conv_id", "left")
               .withColumn("child", (F.col("length") > F.col("depth")) & (F.col("owned_from") <= F.col("depth") + 1))
               .withColumn("saved", F.coalesce("repeated", "total") - F.col("chars") + F.col("size")))
    sums = members.groupBy(*NODE).agg(
        F.count_if(F.coalesce("child", F.lit(False))).alias("n_children"), F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest("saved", F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"),
                           *(F.col(f"after_{i}").alias(f"before_{i}") for i in range(len(PRIMES))))
    return (nodes.join(sums, NODE).join(joined_ids_digest(rows.where("depth = length")), NODE, "left")
            .join(parents, ["depth", *(f"before_{i}" for i in range(len(PRIMES)))], "left")
            .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
