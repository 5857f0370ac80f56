"""Ranked search, filter audit and line cleaning against brute force on small texts made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledger_spark.llm import filter_audit, jobs, ranked_search
from ledger_spark.llm.filter_audit import audit_filters, mark_repeats
from ledger_spark.llm.line_cleaning import LineRules, clean_lines
from ledger_spark.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "x", "É é, 日本 x_y", "a\tb\x0bc\rd", "A" * 5000, "  tail ", "|", "ünï. Ünï"]


def prose(seed, words, kinds=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(["alpha", "Beta", "été", "gamma,", "delta.", "eps"]) + str(int(rng.paretovariate(0.7)) % kinds) for _ in range(words))


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, None) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, block string")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def best_texts(texts, queries, k):
    """Scores every text for every query by the formula."""
    found = [(i, terms_of(t)) for i, t in texts]
    total, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    df = Counter(x for _, t in found for x in set(t))
    counts = [(i, len(t), Counter(t)) for i, t in found]
    for item, text in queries:
        scores = []
        for i, n, tf in counts:
            m = 25 + 75 * n * total // length if length else 0
            s = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                    for t in terms_of(text) if tf[t])
            if s:
                scores.append((-s, i is None, i))
        for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, i, -s


def test_search(spark, monkeypatch):
    texts = [(i * 7 % 12001, prose(i % 4000, 3 + i % 40)) for i in range(12000)] + [(20000 + i, t) for i, t in enumerate(ODD)]
    texts += [(30000, "word " * 3000 + "rare"), (None, "rare words beta1")]
    queries = [(1, prose(3, 30)), (2, "rare rare RARE été1"), (3, None), (4, "?!"), (5, "nothing here"), (None, "beta1 beta2"),
               (7, prose(5, 400)), (8, "日本 x y")]
    items = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    docs = frame(spark, texts).coalesce(1)  # several segments in one task
    got = search(docs, items).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(best_texts(texts, queries, 10), key=repr)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 500)
    assert sorted(map(repr, search(docs, items).collect())) == sorted(map(repr, got))
    assert search(frame(spark, []), items).count() == search(docs, items.limit(0)).count() == 0


def test_marked_repeats(spark):
    texts = [(i, prose(i, 5)) for i in range(3000)] + [(5000 + i, prose(i, 5)) for i in range(0, 3000, 10)]
    marked = mark_repeats(frame(spark, texts)).select("text", "suspect").collect()
    often = {t for t, n in Counter(t for _, t in texts).items() if n > 1}
    assert all(r.suspect for r in marked if r.text in often)
    assert sum(r.suspect for r in marked if r.text not in often) < 100


def test_filter_audit(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BLOCK", 64)
    texts = [(i, (prose(i % 60, i % 9), "SHOUT", prose(i, 30) + "|", None, "")[i % 5]) for i in range(200)]
    langs = [(None, "", "en", "de")[i % 4] for i, _ in texts]
    labels = {i: (i % 3 % 2, i % 2) for i, _ in texts if i % 4}
    docs = spark.createDataFrame([(i, t, x) for (i, t), x in zip(texts, langs)], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    checks = {"s": lambda t: F.length(t) < 20, "b": lambda t: t.contains("|") | t.contains("SH")}
    seen, fails = set(), {}
    for i, t in texts:
        t = t or ""
        fails[i] = {x for x, bad in (("s", len(t) < 20), ("b", "|" in t or "SH" in t), ("e", t in seen)) if bad}
        seen.add(t)
    want = []
    for part in ("", "en", "de"):
        ids = [i for (i, _), x in zip(texts, langs) if (x or "") == part]
        removed = Counter()
        rows = []
        for order in permutations("sbe"):
            left = set(ids)
            for step, x in enumerate(order, 1):
                out = {i for i in left if x in fails[i]}
                removed[x] += len(out)
                rows.append([part, "".join(order), step, len(left - out), len(out), sum(x in fails[i] for i in ids) - len(out),
                             sum(fails[i] == {x} for i in ids), sum(labels.get(i, (0, 0))[0] for i in out),
                             sum(labels.get(i, (0, 0))[1] for i in out), x])
                left -= out
        want += [(*r[:-1], removed[r[-1]]) for r in rows]
    assert sorted(map(tuple, audit_filters(docs, marks, checks, "e").collect())) == sorted(want)
    assert audit_filters(docs.limit(0), marks, checks, "e").count() == 0


def base_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_line_cleaning(spark):
    good = "\n".join(f"{prose(k, 12)}, and so on." for k in range(8))
    texts = dict(enumerate([*ODD, good, good + "\nHome | News | About us | Contact\nSign up for our newsletter.",
                            prose(1, 15) + "\n" + prose(1, 15) + "\n \n" + prose(2, 9) + "\n" + prose(1, 15), "word " * 90000,
                            good.upper(), good.replace(" ", " | "), good.replace("\n", "\r\n"), "so it\ngoes on " * 30 + prose(9, 30) + ".",
                            good[:200] + "\n" + "Read more\n" * 3 + prose(4, 60).upper()]))
    out = {r.doc_id: r for r in clean_lines(frame(spark, texts.items())).collect()}
    for i, text in texts.items():
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == base_measures(text), i
    n = len(ODD)
    assert out[n].kept and out[n].cleaned == good and out[n + 1].kept and out[n + 1].cleaned.strip() == good
    assert (out[n + 1].navigation, out[n + 1].boilerplate) == (1, 1)
    assert not any(out[i].kept for i in (*range(n), n + 3, n + 4, n + 5, n + 8)) and out[n + 6].kept
    assert out[None if None in out else 0].cleaned == "" and clean_lines(frame(spark, []), rules=LineRules(phrases=())).count() == 0


def test_jobs_on_sample(spark, data_root):
    """The registered jobs with their production settings, against the same brute force."""
    folder = f"{data_root}/odd"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = {(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    assert sorted(map(tuple, jobs.texts_for_items(spark, folder).collect()), key=repr) == sorted(best_texts(texts, items, 10), key=repr)
    quality = {r.doc_id: tuple(r)[1:7] for r in jobs.document_quality(spark, folder).collect()}
    assert all(quality[i] == base_measures(t) for i, t in texts)
