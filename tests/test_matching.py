"""Name matching against a plain edit distance over all pairs; the names are made up for the test."""

import random

import pytest

from ledger_spark.operators.matching import folded, nearest_names, suggest_providers
from ledger_spark.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(names, candidates):
    for name in names:
        distances = {c: edits(name, c) for c in candidates}
        yield from ((name, c, d) for c, d in distances.items() if d == min(distances.values()))


@pytest.mark.parametrize("seed", range(3))
def test_nearest_names(spark, seed):
    rng = random.Random(seed)
    places = ["".join(rng.choices("aeioulnrst", k=rng.randrange(1, 12))) for _ in range(40)]
    kinds = ["nhsfoundationtrust", "hospitals", "", "communityhealthcare"]
    candidates = {p + k for p in places for k in rng.sample(kinds, 2)} | {"", "é日本"}
    names = {"", "x", "é日", "zzzzzzzzzzzzzzzzzzzzzzzzzzz", "qq" * 30}
    for c in rng.sample(sorted(candidates), 50):
        text = list(c)
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choices("abcq", k=rng.randrange(2))
        names.add("".join(text))
    found = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"),
                          spark.createDataFrame([(c,) for c in candidates], "candidate string"))
    assert sorted(map(tuple, found.collect())) == sorted(nearest(names, candidates))


def test_suggested_providers(spark):
    listed = [("FT", "Ash Trust", "A1"), ("Trust", "ASH-TRUST", "A2"), ("FT", "Oak Trust", "O1"), ("FT", "Elm", None), ("FT", None, "N1"),
              ("FT", "Oak, Trust", "O1")]
    seen = [("FT", "Ash Trust", 5), ("Trust", "Ash Trust", 6), ("FT", "Elm", 7), ("FT", None, 8), ("FT", "Oak  Trusts", 9)]
    out = suggest_providers(spark.createDataFrame(seen, "sector string, org_name_raw string, rows long"),
                            spark.createDataFrame(listed, "sector string, org_name_raw string, provider_id string"))
    rows = sorted(map(tuple, out.collect()))
    assert rows[0][:2] == ("FT", "Elm") and rows[0][3] == edits("elm", "ashtrust")
    assert rows[-3:] == [("FT", "Oak  Trusts", "O1", 1, 9), ("Trust", "Ash Trust", "A1", 0, 6), ("Trust", "Ash Trust", "A2", 0, 6)]
    assert spark.createDataFrame([("St. É-1²’s",)], "n string").select(folded("n")).first()[0] == "sté1s"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_for_sample(spark, data_root, folder):
    """Each unlisted spelling has its nearest providers, by comparing it with all registered names."""
    data = f"{data_root}/{folder}"
    register = [r for r in spark.read.parquet(f"{data}/provider_register.parquet").withColumn("f", folded("org_name_raw")).collect()
                if r.provider_id is not None and r.org_name_raw is not None]
    fact = jobs._fact(jobs.Tables(spark, data)).groupBy("sector", "org_name_raw").count().withColumn("f", folded("org_name_raw")).collect()
    known, want = {(r.sector, r.org_name_raw) for r in register}, set()
    for r in fact:
        if r.org_name_raw is not None and (r.sector, r.org_name_raw) not in known:
            distances = {(p.provider_id, edits(r.f, p.f)) for p in register}
            least = min(d for _, d in distances)
            want |= {(r.sector, r.org_name_raw, i, d, r["count"]) for i, d in distances if d == least}
    assert want and set(map(tuple, jobs.suggest_provider_matches(spark, data).collect())) == want
