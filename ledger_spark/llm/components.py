"""Connected components of a graph kept in DataFrames, and blocks that bound pair searches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_spark.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours to its smallest neighbour, then its smaller neighbours to it.
    The edge list never grows, and each step only needs a minimum per vertex,
    so a vertex with very many neighbours is aggregated before the shuffle.
    Each round is stored in the shared folder. Returns ``vertex``,
    ``component``; edges with a NULL end are ignored.
    """
    links = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.where("low < a")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).where("a <> b").distinct())
        links = stored(small)
        now = _fingerprint(links)
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
    return tuple(row)


def in_blocks(df: DataFrame, key: str, member: str, weight: Column, capacity: int) -> DataFrame:
    """Add ``block`` so that any two rows of one ``key`` share a block and no block is much over ``capacity``.

    A key of total weight up to half the capacity is one block. A heavier one is
    cut into parts by a hash of ``member``, and each pair of parts makes a block.
    Two rows of one ``part`` meet several times, but only once where ``other`` is
    that part too.
    """
    parts = df.groupBy(key).agg(F.ceil(F.sum(weight) * 2 / capacity).cast("int").alias("__parts"))
    part = F.pmod(F.xxhash64(member), F.col("__parts")).cast("int")
    return (df.join(parts, key)
            .withColumn("part", part)
            .withColumn("other", F.explode(F.expr("sequence(0, __parts - 1)")))
            .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .drop("__parts"))


def linked_groups(members: DataFrame, capacity: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges (``a``, ``b``) that connect whatever is linked within each group.

    ``members`` has ``grp``, ``member`` and ``weight``. ``links`` takes rows (``block``, ``member``, ``known``) and tests the members of
    each block, but for those with one ``known`` component. A group heavier than
    ``capacity`` is dealt to parts, each member to one. Then one member of each component
    found stands for it and meets those of other parts. Only members outside the
    group's largest component are then compared with all parts, so a
    large group of copies is never multiplied.
    """
    share = members.groupBy("grp").agg(F.ceil(F.sum("weight") / capacity).cast("int").alias("parts"))
    dealt = stored(members.join(share, "grp"))

    def alone(rows: DataFrame, salt: int) -> DataFrame:
        part = F.pmod(F.xxhash64("member", F.lit(salt)), F.col("parts"))
        return rows.select(F.xxhash64("grp", part).alias("block"), "member", F.coalesce("component", "member").alias("known"))

    edges = links(alone(dealt.withColumn("component", F.lit(None).cast("long")), 0))
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return edges
    edges = stored(edges)
    large = _with_component(large, edges)
    heads = large.groupBy("grp", "component").agg(F.min_by("weight", "member").alias("weight"), F.min("member").alias("member"))
    share = heads.groupBy("grp").agg(F.ceil(F.sum("weight") / capacity).cast("int").alias("parts"), F.count("*").alias("n"))
    edges = stored(edges.union(links(alone(heads.join(share.where("n > 1"), "grp"), 1))))

    large = _with_component(large.drop("component"), edges)
    sizes = large.groupBy("grp", "component").agg(F.sum("weight").alias("size"))
    main = sizes.groupBy("grp").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                    F.max("size").alias("main_size"), F.sum("size").alias("size"), F.count("*").alias("n"))
    half = capacity / 2
    # The largest component has the last part numbers; its parts meet those of all others, but not each other.
    rest = (large.drop("parts").join(main.where("n > 1"), "grp").withColumn("others", F.ceil((F.col("size") - F.col("main_size")) / half).cast("int"))
            .withColumn("parts", F.ceil(F.col("main_size") / half).cast("int"))
            .withColumn("is_main", F.col("component") == F.col("main"))
            .withColumn("part", F.when(F.col("is_main"), F.col("others") + F.pmod(F.xxhash64("member"), "parts"))
                        .otherwise(F.pmod(F.xxhash64("member"), "others")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(F.col("is_main"), 0).otherwise(F.col("parts"))))))
    return edges.union(links(rest.select(F.xxhash64("grp", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                                         "member", F.col("component").alias("known"))))


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    found = connected_components(edges)
    return stored(members.join(found, members["member"] == found["vertex"], "left")
                  .withColumn("component", F.coalesce("component", "member")).drop("vertex"))


def spanning_links(known: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among some items, without listing all pairs.

    ``known`` gives each item's component so far. ``linked(i, others)`` says which of ``others`` item ``i`` links with. Every
    pair is either tested or already known to be connected.
    """
    group = np.unique(known, return_inverse=True)[1]
    out = []
    for i in range(len(group) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        if not len(others):
            continue
        for j in others[linked(i, others)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((i, j))
    return out
