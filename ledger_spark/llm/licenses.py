"""Licence detection: TF-IDF similarity of notices to templates, inherited down the directory tree."""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.llm.frames import stored

#: Usual notices of common licences: SPDX identifier and wording. A licence can have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"{name}-{version}.0", f"{way} under the {name} version {version}.") for way in ("Distributed", "Released")
      for name, versions in (("GPL", "23"), ("LGPL", "3"), ("AGPL", "3")) for version in versions),
    ("BSD-3-Clause", "Distributed under the BSD 3-Clause terms."),
    ("MPL-2.0", "Distributed under the MPL 2.0."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights. CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    *((f"{short}-{version}", f"{thing} is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"{name} Public License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the "
       "License, or (at your option) any later version.")
      for short, name, thing, versions in (
          ("GPL", "General", "This program", ("2.0", "3.0")), ("LGPL", "Lesser General", "This library", ("2.1", "3.0")),
          ("AGPL", "Affero General", "This program", ("3.0",))) for version in versions),
]
#: A passage without any of these is no licence notice: legal wordings, and the names that licences go by.
#: Names count in capitals only, as "mit" is a common German word.
CUES = (r"(?i)licen[sc]|copyright|permission is hereby|redistribut|public domain"
        r"|(?-i:\b(?:[AL]?GPL|GNU|MPL|BSD|MIT|Apache|Mozilla|CC0|CC.BY|Creative Commons)\b)")
#: Ends of sentences and clauses.
STOP = r"(?<=[.;:!?])\s+"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def license_texts() -> list[tuple[str, str]]:
    """Full texts of common licences, by SPDX identifier.

    The Affero licence and the Creative Commons ones but ShareAlike are worded
    after their sister licences: near enough to tell them apart, not to quote.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in package_files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    shared = texts["CC-BY-SA-4.0"]
    plain = shared.replace("Attribution-ShareAlike", "Attribution").replace("BY-SA Compatible License", "License").replace("ShareAlike", "")
    limited = "in whole or in part, for NonCommercial purposes only"
    for name, base, title in (("BY", plain, ""), ("BY-ND", plain, "-NoDerivatives"), ("BY-NC", plain, "-NonCommercial"),
                              ("BY-NC-ND", plain, "-NonCommercial-NoDerivatives"), ("BY-NC-SA", shared, "-NonCommercial")):
        text = base.replace("Attribution 4.0", f"Attribution{title} 4.0").replace("Attribution-ShareAlike", f"Attribution{title}-ShareAlike")
        texts[f"CC-{name}-4.0"] = text.replace("in whole or in part", limited) if "NC" in name else text
    return sorted(texts.items())


def _passages(text: Column) -> Column:
    """Paragraphs of a text; blank lines, empty comment lines and dated copyright lines end one."""
    ended = F.regexp_replace(text, r"(?im)^([^\w\n]*copyright\b.*\d{4}.*)$", "$1\n\n")
    return F.split(ended, r"\R[^\p{L}\p{N}]*\R")


def _parts(passage: Column) -> Column:
    """The paragraph itself, its lines, its sentences and each two sentences in a row."""
    sentences = F.split(passage, STOP)
    pairs = F.zip_with(sentences, F.slice(sentences, 2, F.size(sentences)), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(F.array(passage), F.split(passage, r"\R"), sentences, pairs)


def _weights(notices: DataFrame, idf: DataFrame, *key: str) -> DataFrame:
    """Unit-length TF-IDF weight of each term of each ``key``."""
    counts = notices.select(*key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*key, "term").count()
    raw = counts.join(idf, "term").withColumn("raw", F.col("count") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*key)))
    return raw.select(*key, "term", (F.col("raw") / length).alias("weight"))


def license_scan(files: DataFrame, id_col: str, path_col: str = "path", text_col: str = "text",
                 notices=tuple(NOTICES), min_score: float = 0.6, texts=None, min_text_score: float = 0.9) -> DataFrame:
    """The licence of every file: its own notice's, else that of the nearest directory above with a licence file.

    Every paragraph, line, sentence and pair of sentences that speaks of a
    licence is compared with the template ``notices``, and every whole text that
    does with the full licence ``texts`` (those of ``license_texts`` if None), by
    cosine of their TF-IDF weights; document frequencies come from all distinct
    ones. A match needs ``min_score``, that of a whole text ``min_text_score``, as
    any two long texts share their common words. A whole text's match goes before
    those of its parts, then the best score
    counts; of equal ones the first identifier by name. Files named like LICENSE
    or COPYING also set the licence of their directory and all below it, until a
    deeper directory has its own; of several in a directory, the best match.

    Returns one row per input row: ``id_col``, ``path_col``, ``license``,
    ``score``, ``origin`` (``own``, ``directory`` or NULL) and ``directory``
    (that the licence is inherited from). NULL texts have no notice; a NULL path
    inherits nothing.
    """
    spark = files.sparkSession
    path = F.col(path_col)
    rows = files.select(F.col(id_col).alias("id"), path.alias("path"), F.col(text_col).alias("text"))
    speaking = rows.where(F.col("text").rlike(CUES))
    parts = (speaking.select("id", "path", F.explode(_passages(F.col("text"))).alias("passage")).where(F.col("passage").rlike(CUES))
             .select("id", "path", F.lit(False).alias("whole"), F.explode(_parts(F.col("passage"))).alias("notice"))
             .where(F.col("notice").rlike(CUES)))
    notice = F.array_join(_terms(F.col("notice")), " ")
    found = (parts.unionByName(speaking.select("id", "path", F.lit(True).alias("whole"), F.col("text").alias("notice")))
             .withColumn("notice", notice).withColumn("line", F.unhex(F.md5("notice"))))
    found = stored(found)  # read several times below; few texts speak of a licence
    templates = [(False, *x) for x in notices] + [(True, *x) for x in (license_texts() if texts is None else texts)]
    names = sorted({name for _, name, _ in templates}, reverse=True)  # so that the greatest rank is the first name
    ranks = spark.createDataFrame(list(enumerate(names)), "rank int, license string")
    templates = spark.createDataFrame([(i, whole, names.index(name), text) for i, (whole, name, text) in enumerate(templates)],
                                      "template int, whole boolean, rank int, notice string")
    distinct = found.select("whole", "line", "notice").distinct()
    everything = distinct.select("notice").unionByName(templates.select("notice"))
    total = everything.agg(F.count("*").alias("total"))
    seen = everything.select(F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term")).groupBy("term").count()
    idf = seen.join(F.broadcast(total)).select("term", (F.log((1 + F.col("total")) / (1 + F.col("count"))) + 1).alias("idf"))
    known = _weights(templates, idf, "template", "whole").withColumnRenamed("weight", "known")
    enough = F.when(F.col("whole"), min_text_score).otherwise(min_score)
    scores = (_weights(distinct, idf, "whole", "line").join(F.broadcast(known), ["whole", "term"])
              .groupBy("whole", "line", "template").agg(F.round(F.sum(F.col("weight") * F.col("known")), 9).alias("score"))
              .where(F.col("score") >= enough).join(F.broadcast(templates.select("template", "rank")), "template"))
    matched = scores.groupBy("whole", "line").agg(F.max(F.struct("whole", "score", "rank")).alias("best"))
    own = (found.select("id", "path", "whole", "line").join(matched, ["whole", "line"])
           .groupBy("id", "path").agg(F.max("best").alias("best")))

    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    licensed = own.where(name.rlike(LICENSE_FILE)).groupBy(directory.alias("above")).agg(F.max("best").alias("given"))
    folders = rows.where("path IS NOT NULL").select(directory.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps")).select(
        "folder", "depth", F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("above"))
    nearest = above.join(licensed, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "given")).alias("near")).select("folder", "near.above", "near.given")

    own = own.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "best")
    same = F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path"))
    joined = (rows.select("id", "path").join(own, same, "left")
              .withColumn("folder", directory).join(nearest, "folder", "left")
              .withColumn("rank", F.coalesce("best.rank", "given.rank"))
              .join(F.broadcast(ranks), "rank", "left"))
    inherits = F.col("best").isNull() & F.col("given").isNotNull()
    return joined.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), "license",
        F.coalesce("best.score", "given.score").alias("score"),
        F.when(F.col("best").isNotNull(), "own").when(inherits, "directory").alias("origin"),
        F.when(inherits, F.col("above")).alias("directory"))
