"""Exact ranked search over whole texts with range-maximum tables on posting lists.

Texts are scored by term weight and saturated term frequency, in whole numbers.
Tasks hold the posting lists of a segment of texts, and on each list a sparse
table that gives the largest impact within any interval of texts. A query starts
with the whole segment as one interval. The interval with the highest bound, the sum
of its lists' largest impacts, is taken first: the text with the largest single
impact in it is scored and splits it in two. Intervals whose bound is below the
k-th best score so far are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.llm.frames import document_runs, text_bytes
from ledger_spark.llm.hashing import RUN_BYTES, byte_flags, byte_table, word_hashes
from ledger_spark.session import stored

#: ASCII bytes other than digits and letters; all else belongs to terms.
GAPS = byte_flags(*(b for b in range(128) if not chr(b).isalnum()))
#: Bytes of query texts that are answered in one pass over the collection.
QUERY_BYTES = 16 << 20
#: Texts of one segment.
SEGMENT = 4096
#: Texts that one task searches; a task's best texts so far spare it later intervals.
TASK_TEXTS = 50_000
#: Intervals of each query that are opened together.
WIDTH = 16
#: Stands for a NULL id.
NO_ID = 2**63 - 1


def _terms(column: pa.Array):
    """Per run of texts: its first and last row, hashes of all terms in order, and each text's first term."""
    data, offsets = text_bytes(column)
    table = byte_table(fold_case=True)
    for a, b in document_runs(offsets, RUN_BYTES):
        yield a, b, *word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], table, GAPS)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring texts of ``docs`` for each query, found exactly.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased. With N texts that have terms, L terms in them, n
    in a text and df texts that hold a term, the term weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))), and each of its occurrences in the query adds
    weight * (10^9 tf div (1000 tf + 8 m)) to a text's score, with
    m = 25 + 75 n N div L. Terms are told apart by 64-bit hashes.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``; only scores
    above 0, equal ones by ascending id, NULL ids last. Queries without terms give no rows; NULL
    texts have none. A query repeated with one id and text is answered once. Queries are
    read in blocks of bounded size, each in one pass over ``docs``.
    """
    wanted = queries.select(F.col(query_col).cast("long").alias("item"), F.col(query_text_col).alias("text")).where(
        "text IS NOT NULL").distinct()
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // QUERY_BYTES) or 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        hits = _search_block(texts, QueryBlock.of(part), k)
        found = hits if found is None else found.union(hits)
    return found.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


@dataclass(frozen=True)
class QueryBlock:
    """Queries as rows of numbered terms: query ``q`` has ``terms[at[q]:at[q + 1]]``, each ``times`` often."""

    items: np.ndarray
    hashes: np.ndarray
    at: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @staticmethod
    def of(queries: pa.Table) -> QueryBlock:
        found = [(hashes, a + np.repeat(np.arange(b - a), np.diff(at)))
                 for a, b, hashes, at in _terms(queries["text"])] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        hashes, owner = (np.concatenate(x) for x in zip(*found))
        known, term = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(owner * max(1, len(known)) + term, return_counts=True)
        owner, term = np.divmod(pairs, max(1, len(known)))
        items = queries["item"].fill_null(NO_ID).to_numpy()
        return QueryBlock(items, known, np.searchsorted(owner, np.arange(len(items) + 1)), term, times)


def _search_block(texts: DataFrame, queries: QueryBlock, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    hashes = context.broadcast(queries.hashes)
    postings = stored(texts.mapInArrow(_count_terms(hashes), "id long, n long, terms array<int>, tf array<int>"), "postings")
    n_texts, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(queries.hashes), np.int64)
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df[counted["term"].to_numpy()] = counted["df"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * df + 1))).astype(np.int64)
    shared = context.broadcast(QueryBlock(queries.items, queries.hashes, queries.at, queries.terms, queries.times, weights))
    # The stored lists are small for the work they make, so they are dealt anew.
    dealt = postings.where(F.size("terms") > 0).repartition(-(-n_texts // TASK_TEXTS) or 1)
    best = dealt.mapInArrow(
        _search_segments(shared, k, n_texts, n_terms), "item long, query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def _count_terms(shared):
    """Number of terms of each text, and how often it holds each term of the queries."""
    def run(batches):
        known = shared.value
        for batch in batches:
            for a, b, hashes, at in _terms(batch["text"]):
                place = np.searchsorted(known, hashes)
                place[place == len(known)] = 0
                hit = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
                owner = np.searchsorted(at, hit, side="right") - 1
                pairs, tf = np.unique(owner * max(1, len(known)) + place[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(known)))
                cuts = pa.array(np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(np.diff(at)),
                     pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(tf.astype(np.int32)))], ["id", "n", "terms", "tf"])
    return run


def _search_segments(shared, k: int, n_texts: int, n_terms: int):
    def run(batches):
        queries = shared.value
        best = TopTexts(len(queries.items), k)
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT):
                rows = batch.slice(at, SEGMENT)
                Segment(rows.take(pc.sort_indices(rows["id"])), queries.weights, n_texts, n_terms).search(queries, best)
        query, ids, scores = best.rows()
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.items[query], mask=queries.items[query] == NO_ID), pa.array(query.astype(np.int32)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
            ["item", "query", "id", "score"])
    return run


class TopTexts:
    """The best ``k`` texts of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), NO_ID, np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([query, np.repeat(changed, self.k)])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.scores[query[top], place[top]] = scores[order][top]
        self.ids[query[top], place[top]] = ids[order][top]

    def worth(self, query: np.ndarray, bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        """Whether texts from ``first_id`` on that score up to ``bound`` can still get in."""
        last = self.scores[query, -1]
        return (bound > last) | (bound == last) & (bound > 0) & (first_id < self.ids[query, -1])

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, place = np.nonzero(self.scores)
        return query, self.ids[query, place], self.scores[query, place]


class Segment:
    """Posting lists of some texts, ordered by id, with a range-maximum table over their impacts."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, n_texts: int, n_terms: int):
        self.ids = rows["id"].fill_null(NO_ID).to_numpy()
        size = len(self.ids)
        doc = np.repeat(np.arange(size), rows["terms"].value_lengths().to_numpy())
        term = rows["terms"].flatten().to_numpy().astype(np.int64)
        tf = rows["tf"].flatten().to_numpy().astype(np.int64)
        m = 25 + 75 * rows["n"].to_numpy() * n_texts // n_terms
        keys = term * size + doc
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = (weights[term] * (10**9 * tf // (1000 * tf + 8 * m[doc])))[order]
        # Impact and text in one number: the largest tells both.
        table = self.impacts * SEGMENT + doc[order]
        levels, longest = [table], int(np.bincount(term).max())
        while 2 ** len(levels) <= longest:
            half = 2 ** (len(levels) - 1)
            levels.append(np.append(np.maximum(table[:-half], table[half:]), table[-half:]))
            table = levels[-1]
        self.table = np.stack(levels)

    def largest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Largest entry of each range of postings; -1 for empty ranges."""
        level = np.frexp(np.maximum(end - first, 1).astype(np.float64))[1] - 1
        found = np.maximum(self.table[level, np.minimum(first, len(self.keys) - 1)], self.table[level, np.maximum(end - (1 << level), 0)])
        return np.where(end > first, found, -1)

    def search(self, queries: QueryBlock, best: TopTexts) -> None:
        size = len(self.ids)
        n = len(queries.items)
        query, first, end = np.arange(n), np.zeros(n, np.int64), np.full(n, size)
        lists = Lists(queries, query)
        bound, split = lists.bounds(self.largest(*(np.searchsorted(self.keys, lists.term * size + x) for x in (0, size))))
        while True:
            open_ = np.flatnonzero(best.worth(query, bound, self.ids[np.minimum(first, size - 1)]) & (end > first))
            if not len(open_):
                return
            query, first, end, bound, split = (x[open_] for x in (query, first, end, bound, split))
            order = np.lexsort((-bound, query))
            chosen = np.zeros(len(query), bool)
            chosen[order] = np.arange(len(query)) - np.searchsorted(query[order], query[order]) < WIDTH
            q, a, b, d = (x[chosen] for x in (query, first, end, split))
            lists = Lists(queries, q)
            start, stop, at = (np.searchsorted(self.keys, lists.term * size + lists.spread(x)) for x in (a, b, d))
            here = self.keys[np.minimum(at, len(self.keys) - 1)] == lists.term * size + lists.spread(d)
            best.add(q, self.ids[d], lists.total(np.where(here, self.impacts[np.minimum(at, len(self.keys) - 1)], 0)))
            left, right = lists.bounds(self.largest(start, at)), lists.bounds(self.largest(at + here, stop))
            rest = ~chosen
            query = np.concatenate([query[rest], q, q])
            first, end = np.concatenate([first[rest], a, d + 1]), np.concatenate([end[rest], d, b])
            bound, split = (np.concatenate([x[rest], y, z]) for x, y, z in zip((bound, split), left, right))


class Lists:
    """The posting lists of some queries' terms, one after another."""

    def __init__(self, queries: QueryBlock, chosen: np.ndarray):
        self.sizes = queries.at[chosen + 1] - queries.at[chosen]
        self.cuts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(self.sizes.sum()) + self.spread(queries.at[chosen] - self.cuts)
        self.term, self.times = queries.terms[place], queries.times[place]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per query for each of its lists."""
        return np.repeat(values, self.sizes)

    def total(self, impacts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(impacts * self.times, 0), self.cuts) * (self.sizes > 0)

    def bounds(self, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the lists' largest impacts, and the text with the largest of all."""
        top = np.maximum.reduceat(np.append(largest, -1), self.cuts)
        return self.total(np.maximum(largest, 0) // SEGMENT), np.maximum(top, 0) % SEGMENT
