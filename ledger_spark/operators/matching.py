"""Exact matching of names by edit distance, without comparing all of them with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.session import stored

#: Distances within which names are matched, one after another; those still unmatched are compared with every candidate.
DISTANCES = (1, 3, 7, 15)
LONGEST_SEGMENT = 4


def folded(name: str | Column) -> Column:
    """A name in lower case with nothing but the letters and digits of any script."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def nearest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each of ``names`` the ``candidates`` at the least edit distance, ties included: name, candidate, distance.

    Both have one column of distinct, non-null texts, ``name`` and ``candidate``. Of k + 1
    segments of a candidate that do not overlap, k edits leave one whole. So each candidate is
    listed under its k + 1 segments that the fewest candidates share, and only names that hold one
    of them are compared with it. Names without a match within k go on with a larger k.
    """
    left = stored(names, "names")
    listed = stored(candidates.withColumn("size", F.length("candidate")), "candidates")
    found = None
    for k in (*DISTANCES, None):
        pairs = _held_segments(left, k).join(_rarest_segments(listed, k), "segment").select("name", "candidate").distinct()
        distance = F.levenshtein("name", "candidate")
        near = pairs.withColumn("distance", distance) if k is None else pairs.withColumn("distance", distance).where(F.col("distance") <= k)
        least = F.min("distance").over(Window.partitionBy("name"))
        best = stored(near.withColumn("least", least).where("distance = least").select("name", "candidate", "distance"), "nearest")
        found = best if found is None else found.unionByName(best)
        left = stored(left.join(best, "name", "left_anti"), "names")
        if left.isEmpty():
            break
    return found


def _rarest_segments(candidates: DataFrame, k: int | None) -> DataFrame:
    """(segment, candidate) with k + 1 separate segments of each candidate; one too short for them is listed under ''."""
    if k is None:
        return candidates.select(F.lit("").alias("segment"), "candidate")
    width = F.least(F.floor(F.col("size") / (k + 1)), F.lit(LONGEST_SEGMENT)).cast("int")
    cut = candidates.withColumn("width", width)
    segments = cut.where("width > 0").select("candidate", F.posexplode(F.expr(
        "transform(sequence(1, size - width + 1, width), i -> substring(candidate, i, width))")).alias("place", "segment"))
    shared = segments.groupBy("segment").agg(F.countDistinct("candidate").alias("n"))
    order = Window.partitionBy("candidate").orderBy("n", "segment", "place")
    chosen = segments.join(shared, "segment").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    return chosen.select("segment", "candidate").union(cut.where("width = 0").select(F.lit(""), "candidate"))


def _held_segments(names: DataFrame, k: int | None) -> DataFrame:
    """Every text of up to ``LONGEST_SEGMENT`` characters within each name, and ''."""
    if k is None:
        return names.select("name", F.lit("").alias("segment"))
    held = F.expr(f"""array_distinct(flatten(transform(sequence(0, {LONGEST_SEGMENT}), w ->
        transform(sequence(1, greatest(length(name) - w + 1, 1)), i -> substring(name, i, w)))))""")
    return names.select("name", F.explode(held).alias("segment"))


def suggest_providers(spellings: DataFrame, providers: DataFrame) -> DataFrame:
    """Registered providers with the most similar name for each organisation spelling without a provider id.

    ``spellings`` has sector, org_name_raw and rows. One row per spelling and provider id at the least
    distance between the folded names; candidates of both sectors count.
    """
    known = providers.where("provider_id IS NOT NULL")
    keys = ["sector", "org_name_raw"]
    unknown = stored(spellings.where("org_name_raw IS NOT NULL").join(known.select(keys), keys, "left_anti")
                     .withColumn("name", folded("org_name_raw")), "unlisted_spellings")
    listed = known.where("org_name_raw IS NOT NULL").select(folded("org_name_raw").alias("candidate"), "provider_id").distinct()
    near = nearest_names(unknown.select("name").distinct(), listed.select("candidate").distinct())
    return (unknown.join(near, "name").join(listed, "candidate")
            .groupBy(*keys, "provider_id").agg(F.min("distance").alias("distance"), F.first("rows").alias("rows"))
            .select(*keys, "provider_id", "distance", "rows"))
