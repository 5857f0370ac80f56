"""De-duplication operators against brute force on small texts and vectors made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledger_spark.llm import ngram_join, repeated_text
from ledger_spark.llm.components import connected_components, linked_groups, spanning_links
from ledger_spark.llm.exact_dedup import exact_copies, without_copies
from ledger_spark.llm.frames import key_groups
from ledger_spark.llm.ngram_join import ngram_components
from ledger_spark.llm.repeated_text import cut_repeats
from ledger_spark.llm.vector_dedup import near_vectors

DOCS = "doc_id long, text string, digest string, n int"


def rows_of(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def prose(seed, words):
    random.seed(seed)
    return [random.choice(["alpha", "Beta", "été", "gamma", "delta", "eps", "zeta", "日本", "theta"]) + str(random.randrange(30))
            for _ in range(words)]


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            for j in ids:
                if linked(i, j):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def test_exact_copies(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (7, None), (8, ""), (None, "a b"), (4, "a b"), (6, "x"), (6, "x")]
    texts += [(100 + i, "very\ncommon") for i in range(50)]
    for support in (0.5, 0.01):
        out = exact_copies(rows_of(spark, texts), support=support).collect()
        assert len(out) == len(texts)
        by_id = {r.doc_id: r for r in out}
        assert [by_id[i].keep_id for i in (5, 3, None, 9, 7, 8, 4, 6, 149)] == [3, 3, 3, 9, 7, 7, 4, 6, 100]
        assert by_id[149].group_size == 50 and by_id[None].group_size == 3
        assert by_id[5].text_sha256 == hashlib.sha256(b"a b").hexdigest()
        assert sum(r.kept for r in out) == 6 and sum(r.kept for r in out if r.doc_id == 6) == 1
    kept = without_copies(rows_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7, 9, 100] and kept.columns == ["doc_id", "text", "digest", "n"]


@pytest.mark.parametrize("words, percent, together", [(3, 90, None), (5, 80, None), (5, 80, 4)])
def test_ngram_components(spark, monkeypatch, words, percent, together):
    if together:  # groups of copies are then too large for one block
        monkeypatch.setattr(ngram_join, "LISTED_TOGETHER", together)
        monkeypatch.setattr(ngram_join, "VERIFIED_TOGETHER", together * 300)
    texts = {}
    for k in range(12):
        base = prose(k, random.Random(k).choice([4, 30, 60, 300]))
        for j in range(6):
            copy = list(base)
            for i in range(j):
                copy[(i * 37 + j) % len(copy)] = f"edit{j}"
            texts[k * 10 + j] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " \n", 203: "two words", 204: "TWO  words", 205: "two", 206: " ".join(prose(99, 5000))}

    def grams(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: grams(t) for i, t in texts.items()}
    low = smallest_reachable(sorted(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
    out = {r.doc_id: r for r in ngram_components(rows_of(spark, texts.items()), words=words, percent=percent).collect()}
    assert {i: r.component_id for i, r in out.items()} == low
    assert {i: r.n_shingles for i, r in out.items()} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("sizes", [(500, 1100), (1100, 500)])
def test_ngram_components_of_very_different_sizes(spark, sizes):
    texts = [(i, " ".join(f"w{k}" for k in range(n))) for i, n in enumerate(sizes)]
    out = ngram_components(rows_of(spark, texts), words=1, percent=40).collect()
    assert [r.component_id for r in out] == [0, 0]


def without_seen_strings(texts):
    seen, expected = set(), {}
    for i, text in sorted({i: t for i, t in texts}.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return expected


def test_cut_repeats(spark):
    shared, line = " ".join(prose(1, 60)), "-" * 260
    texts = [(1, "start " + shared), (2, shared + " end"), (3, line), (4, None), (5, ""), (6, "short"), (8, "é" * 120),
             (7, " ".join(prose(2, 40)) + shared[50:300] + "!" + shared[:150]), (9, "x" + "é" * 120), (9, "x" + "é" * 120),
             (10, "start " + shared), (11, "start " + shared), (12, "short")]
    expected = without_seen_strings(texts)
    out = cut_repeats(rows_of(spark, texts), carry=["digest"]).collect()
    assert len(out) == len(texts) and {r.doc_id: bytes(r.kept) for r in out} == expected
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept) and r.digest == "x" for r in out)
    long = [(20, " ".join(prose(3, 80_000))), (21, " ".join(prose(3, 80_000)[30_000:70_000]) + shared)]
    assert {r.doc_id: bytes(r.kept) for r in cut_repeats(rows_of(spark, long)).collect()} == without_seen_strings(long)
    for r in cut_repeats(rows_of(spark, texts), whole_characters=True).collect():
        bytes(r.kept).decode()


def test_cut_repeats_of_a_passage_in_many_surroundings(spark):
    passage = " ".join(prose(1, 40))
    texts = [(i, f"{' '.join(prose(2 * i, 12))} {passage} {' '.join(prose(2 * i + 1, 12))}") for i in range(300)]
    texts.append(texts[50])
    out = cut_repeats(rows_of(spark, texts).repartition(5), together=40).collect()
    assert len(out) == len(texts) and {r.doc_id: bytes(r.kept) for r in out} == without_seen_strings(texts)

    # No anchor of the passage gathers a row of every document.
    ids, anchors = [i for i, _ in texts[:300]], repeated_text._anchor_counts(100)
    batch = pa.RecordBatch.from_pydict({"id": ids, "version": ids, "text": [t for _, t in texts[:300]]})
    found = Counter(a for part in anchors([batch]) for a in part["anchor"].to_pylist())
    crowded = [a for a, n in found.items() if n > 40]
    marked = pa.RecordBatch.from_pydict({**batch.to_pydict(), "anchors": [list(found)] * 300, "crowded": [crowded] * 300})
    rows = Counter(a for part in repeated_text._pieces(100)([marked]) for a in part["anchor"].to_pylist())
    assert max(found.values()) == 300 and max(rows.values()) <= 40


def test_near_vectors(spark):
    random_numbers = np.random.default_rng(5)
    base = random_numbers.normal(size=(40, 48))
    rows = [(i, (base[i % 40] + random_numbers.normal(size=48) * (0.1 if i % 3 else 0)).tolist(), i % 2) for i in range(400)]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [None] + [1.0] * 47, 1), (903, [float("nan")] * 48, 1), (904, [], 1),
           (905, base[0].tolist(), None), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    out = {r.vec_id: r for r in near_vectors(df).collect()}
    found = np.array([out[i].n_links for i in range(400)])
    assert (found <= links.sum(1) - 1).all() and found.sum() >= 0.97 * (links.sum() - 400) > 1000
    assert all(out[i].n_links == 0 and out[i].kept for i in range(900, 906)) and out[907].component_id == 906


def test_linked_groups_copy_no_large_group(spark):
    """All links are found, and members of the largest component meet only those outside it."""
    rows = [(1, i) for i in range(3000)] + [(2, i) for i in range(2990, 3020)]
    members = spark.createDataFrame(rows, "grp long, member long").withColumn("weight", F.lit(1))
    seen = []

    def links(dealt):
        seen.append(dealt.count())

        def test_all(batches):
            for block in key_groups(batches, "block"):
                # Members below 2980 link with each other, all others with the next one only.
                ids = np.sort(block["member"].to_numpy())
                known = spanning_links(ids, lambda i, others: (ids[others] < 2980) | (ids[others] - ids[i] == 1))
                pairs = np.array([(ids[i], ids[j]) for i, j in known], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(test_all, "a long, b long")

    out = connected_components(linked_groups(members, 100, links)).collect()
    assert len(out) == 3020 and {r.component for r in out} == {0}
    assert seen[0] == len(rows) and sum(seen) < 3 * len(rows)


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40 + k) for k in range(10)] + [(7, 7), (None, 3)]
    out = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(21)} | {i: 40 for i in range(40, 51)}
    assert spanning_links(np.arange(4), lambda i, others: (others - i) == 2) == [(0, 2), (1, 3)]


def test_empty_tables(spark):
    docs = rows_of(spark, [])
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for out in (exact_copies(docs), without_copies(docs), ngram_components(docs), cut_repeats(docs), near_vectors(vectors)):
        assert out.count() == 0
