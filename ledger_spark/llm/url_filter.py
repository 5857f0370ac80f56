"""URL filtering by rules and by path templates learned from labelled pages and from the URLs that the rules decide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Segments that look like identifiers: numbers, long hexadecimal strings, and either with a file ending.
VARIABLE = r"^([0-9]+|[0-9a-fA-F-]{8,})(\.[A-Za-z0-9]+)?$"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (rule, verdict) that fits, as a struct, or NULL. A rule ``host/path`` also fits subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                max_children: int = 50, z: float = 1.96, smoothing: float = 1.0, purity: float = 0.9,
                bad: Column | None = None) -> DataFrame:
    """Allow or block each URL: by the longest fitting rule, else by its path template.

    ``bad`` labels pages for the templates to learn from: true, false or NULL for unlabelled ones. A
    URL that a rule decides is labelled by its verdict.

    Templates form a tree per host. A segment becomes a wildcard if it looks like
    an identifier, or if it has more than ``max_children`` siblings and rules
    decide no URL below it. Sibling branches that rules have decided are merged
    if their share of blocked URLs does not differ from that of all siblings by
    more than ``z`` standard errors. URLs in a branch without decided ones are
    judged apart from all others, even below an equal template, so no verdict
    depends on the number of siblings. A template is
    rejected if (blocked + s) / (decided + 2 s) reaches ``purity``, with s the
    ``smoothing``; a template without decided URLs is allowed.

    Returns one row per input row, repeated ones too: ``id_col``, ``host``,
    ``path``, ``rule`` (NULL if none fits), ``verdict`` and ``template``. A NULL
    URL or one without ``://`` has an empty host and path, and is allowed.
    """
    ruled = F.col("ruled")
    urls = (pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"), (F.lit(None).cast("boolean") if bad is None else bad).alias("label"))
            .withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("parts", F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                                             lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))))
    label = F.coalesce(ruled["verdict"] == "block", "label")
    shapes = stored(urls.groupBy("host", "parts").agg(F.count(label).alias("decided"), F.count(F.when(label, 1)).alias("blocked")))

    steps = shapes.select("host", "parts", "decided", "blocked", F.posexplode("parts").alias("at", "part")).withColumn(
        "parent", F.xxhash64(F.slice("parts", 1, F.col("at"))))
    node = ["host", "at", "parent"]
    branches = steps.groupBy(*node, "part").agg(F.sum("decided").alias("n"), F.sum("blocked").alias("bad"))
    siblings = Window.partitionBy(*node)
    share = F.sum("bad").over(siblings) / F.sum("n").over(siblings)
    alike = (F.col("n") > 0) & (F.abs(F.col("bad") / F.col("n") - F.col("share"))
                                <= z * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("n")))
    branches = (branches.withColumn("share", F.when(F.sum("n").over(siblings) > 0, share))
                .withColumn("children", F.count("*").over(siblings))
                .withColumn("name", F.when((F.col("children") > max_children) & (F.col("n") == 0), "*")
                            .when((F.col("children") > 1) & alike, "(alike)").otherwise(F.col("part"))))
    named = (steps.join(branches.select(*node, "part", "name", "n"), [*node, "part"])
             .groupBy("host", "parts").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("names"),
                                           (F.min("n") > 0).alias("evident")))
    templates = shapes.join(named, ["host", "parts"], "left").withColumn("template", F.concat(
        F.lit("/"), F.coalesce(F.array_join(F.col("names.name"), "/"), F.lit(""))))
    same = Window.partitionBy("host", "template", "evident")
    rate = (F.sum("blocked").over(same) + smoothing) / (F.sum("decided").over(same) + 2 * smoothing)
    judged = templates.select("host", "parts", "template",
                              F.when((F.sum("decided").over(same) > 0) & (rate >= purity), "block")
                              .otherwise("allow").alias("learned"))
    return urls.join(judged, ["host", "parts"], "left").select(
        F.col("id").alias(id_col), "host", "path", ruled["rule"].alias("rule"),
        F.coalesce(ruled["verdict"], "learned").alias("verdict"), "template")
