"""How text filters interact: what each removes, for every order in which they can run.

A text's failures make a bit mask, one bit per filter. What any order of the
filters removes at any step follows from the number of texts per mask, so the
texts are read for their masks only, and the orders are worked out from the counts.

The filter for repeated texts needs to know whether an earlier text is the same.
A counting Bloom filter answers that for most: every text adds one to a few
counters, and the counters of all tasks add up. A text with a counter that only
it has reached is unique. Only the others are shuffled, to find the smallest id
of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_spark.session import stored

#: Counters of one block; a text's counters all lie in one, so that one lookup finds them.
BLOCK = 32_768
COUNTERS_PER_TEXT = 3
#: At most so many blocks are broadcast, as 4 kB each. With more texts than they can tell apart, more texts are shuffled.
MOST_BLOCKS = 8_192
NO_ID = 2**63 - 1


def mark_repeats(rows: DataFrame, text_col: str = "text", spare: int = 16) -> DataFrame:
    """Add ``suspect``: whether a row's text may occur more than once. All others are certainly unique.

    The filter has ``spare`` counters per row, in up to ``MOST_BLOCKS`` blocks.
    """
    blocks = min(MOST_BLOCKS, -(-rows.count() * spare // BLOCK) or 1)
    hashes = [F.xxhash64(F.lit(k), text_col) for k in range(COUNTERS_PER_TEXT)]
    marked = rows.withColumn("block", F.pmod(F.xxhash64(text_col), F.lit(blocks))).withColumn(
        "slots", F.array_distinct(F.array(*[F.pmod(h, F.lit(BLOCK)) for h in hashes])))
    shared = (marked.select("block", F.explode("slots").alias("slot")).groupBy("block", "slot").agg(F.count("*").alias("n"))
              .where("n > 1").groupBy("block").agg(F.expr("bitmap_construct_agg(slot)").alias("bits")))
    reached = """forall(slots, s -> cast(conv(hex(substring(bits, cast(s div 8 AS int) + 1, 1)), 16, 10) AS int)
                                   & shiftleft(1, cast(s % 8 AS int)) != 0)"""
    return (marked.join(F.broadcast(stored(shared, "repeat_counters")), "block", "left")
            .withColumn("suspect", F.coalesce(F.expr(reached), F.lit(False))).drop("block", "slots", "bits"))


def audit_filters(docs: DataFrame, labels: DataFrame, checks: Mapping[str, Callable[[Column], Column]], repeats: str,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order, per part of the collection.

    ``checks`` gives each filter's name and its failure condition on a text;
    ``repeats`` names the filter that a text fails if it equals that of a smaller
    id in the whole table. ``labels`` (``id_col``, ``quality``, ``toxic``) may cover
    some texts. Returns one row per part, ``filter_order`` (all names joined) and
    ``step`` (from 1), for the filter at that step: ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing it, but removed before), ``unique_fails`` (failing
    only it), ``good_lost`` and ``toxic_lost`` (removed texts with quality 1, toxic
    1), and ``shapley``, the filter's removals summed over all orders.

    NULL texts are empty and a NULL part is the empty string. NULL ids come after
    all others. Rows repeated with one id and text all count as the first. A
    part without rows gives none. The number of orders grows with the factorial of
    the number of filters.
    """
    names = [*checks, repeats]
    text = F.col("text")
    rows = mark_repeats(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                                    F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                                    F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    version = F.xxhash64("text").alias("version")
    failures = sum(check(text).cast("int") * 2**i for i, check in enumerate(checks.values()))
    firsts = rows.where("suspect").groupBy("text").agg(F.min("id").alias("id")).select("id", version, F.lit(True).alias("first"))
    judged = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeat = (F.col("suspect") & F.col("first").isNull()).cast("int") * 2 ** len(checks)
    masks = (rows.select("id", version, "part", "suspect", failures.alias("failures"))
             .join(firsts, ["id", "version"], "left").join(judged, "id", "left")
             .groupBy("part", (F.col("failures") + repeat).alias("mask"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return _by_order(masks, names)


def _by_order(masks: DataFrame, names: list[str]) -> DataFrame:
    """Work out every step of every order from the counts per mask."""
    everything = 2 ** len(names) - 1
    # What a filter does depends only on which filters ran before it, not on their order.
    steps = [(2**i, before) for i in range(len(names)) for before in range(everything + 1) if not before & 2**i]
    pairs = F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in steps]))
    fails, gone = F.expr("mask & own != 0"), F.expr("mask & before != 0")

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    effects = (masks.select("*", pairs.alias("pair")).select("*", "pair.*").groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.expr("mask = own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # A text falls to each filter that it fails in an equal share of all orders.
        F.sum(F.when(fails, F.expr(f"n * ({factorial(len(names))} div bit_count(mask))")).otherwise(0)).alias("shapley")))
    orders = [("".join(names[i] for i in order), at + 1, 2**order[at], sum(2**i for i in order[:at]))
              for order in permutations(range(len(names))) for at in range(len(names))]
    table = masks.sparkSession.createDataFrame(orders, "filter_order string, step int, own int, before int")
    return effects.join(F.broadcast(table), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
