"""Similarity join of documents on sets of word n-grams, by vertical partitioning.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Equal sets are joined first by digest and go on as one. All n-grams
have one global order, frequent ones last; of each set only the first few in
that order are indexed, enough that any two linking sets share one. Sets that
share an indexed n-gram are compared by small parity bitmaps, whose distance is
never more than the sets' true difference, so no link is lost there. What
remains is verified on the whole texts: the n-gram order is cut into fragments,
the overlap within each fragment is counted separately, and the counts are
summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.llm.components import connected_components, linked_groups, spanning_links
from ledger_spark.llm.frames import document_runs, key_groups, stored, text_bytes
from ledger_spark.llm.hashing import RUN_BYTES, byte_table, shingle_sets

#: A set's parity bitmap has at least as many bits as the set has elements, within these bounds.
BITMAP_BITS = (256, 4096)
#: An n-gram in this many documents of one input split counts as frequent.
FREQUENT_IN_SPLIT = 4
#: At most so many frequent n-grams are ordered by their count; the others are ordered by hash. Results don't depend on it.
ORDERED_GRAMS = 1_000_000
FRAGMENTS = 8
#: Sets compared by bitmap in one block.
LISTED_TOGETHER = 4096
#: N-grams compared in one block, each text counting for 256 more.
VERIFIED_TOGETHER = 2_000_000


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs``: texts whose n-gram sets overlap by ``percent`` of their union.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text with fewer than ``words`` words has its whole word
    sequence as only element. Returns one row per input row, repeated rows
    included: ``id_col``, ``n_shingles`` (set size) and ``component_id``, the
    smallest id reachable over links, itself included. NULL, empty and blank
    texts have an empty set, link with nothing and form their own component. A
    row with a NULL id takes part, but never names a component unless it is alone.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(docs.mapInArrow(_summaries(words), "id long, n long, digest binary, key long, bits binary"))
    classes = stored(sets.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("rep"), F.first("key").alias("key"), F.first("n").alias("n"), F.first("bits").alias("bits")))

    order = docs.sparkSession.sparkContext.broadcast(_frequent_grams(docs, words))
    prefixes = (docs.mapInArrow(_prefixes(words, percent, order), "gram long, key long, n long")
                .repartition("gram").dropDuplicates(["gram", "key"]))
    by_size = Window.partitionBy("gram").orderBy("n")
    fits = ((100 * F.lag("n").over(by_size) >= percent * F.col("n"))
            | (100 * F.col("n") >= percent * F.lead("n").over(by_size)))
    # N-grams of one passage are shared by the same sets; one list of members stands for them all.
    members = F.bit_xor(F.xxhash64("key")).over(Window.partitionBy("gram"))
    lists = (prefixes.withColumn("fits", fits).where("fits").select(members.alias("list"), "key")
             .repartition("key").dropDuplicates(["list", "key"]))
    bits = classes.select(F.col("key").alias("member"), "n", "bits")
    near = linked_groups(lists.select(F.col("list").alias("grp"), F.col("key").alias("member"), F.lit(1).alias("weight")), LISTED_TOGETHER,
                         lambda dealt: _by_block(dealt.join(bits, "member")).mapInArrow(_bitmap_links(percent), "a long, b long"))
    clusters = connected_components(near)

    members = clusters.join(classes, F.col("vertex") == F.col("key")).select(
        F.col("component").alias("grp"), F.col("rep").alias("member"), (F.col("n") + 256).alias("weight"))
    texts = docs.withColumnRenamed("id", "member")
    links = linked_groups(members, VERIFIED_TOGETHER, lambda dealt: _by_block(dealt.join(texts, "member")).mapInArrow(
        _verified_links(words, percent), "a long, b long"))
    components = connected_components(links)

    named = (classes.select("digest", "rep").join(components, F.col("rep") == F.col("vertex"), "left")
             .select("digest", F.coalesce("component", "rep").alias("component")))
    return sets.select("id", "n", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "member")


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(column)
    table = byte_table(fold_case=True)
    for a, b in document_runs(offsets, RUN_BYTES):
        yield from shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words, table)


def _set_key(grams: np.ndarray) -> tuple[bytes, int]:
    """A set's digest, and its first eight bytes as a number."""
    digest = blake2b(grams.tobytes(), digest_size=16).digest()
    return digest, int.from_bytes(digest[:8], "little", signed=True)


def _summaries(words: int):
    def run(batches):
        for batch in batches:
            n, digests, keys, bits = [], [], [], []
            for grams in _sets(batch["text"], words):
                digest, key = _set_key(grams)
                size = min(max(BITMAP_BITS[0], 1 << len(grams).bit_length()), BITMAP_BITS[1])
                parity = np.bincount((grams % np.uint64(size)).astype(np.int64), minlength=size) & 1
                n.append(len(grams))
                digests.append(digest)
                keys.append(key)
                bits.append(np.packbits(parity.astype(np.uint8), bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.int64()), pa.array(bits, pa.binary())], ["id", "n", "digest", "key", "bits"])
    return run


def _frequent_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted by hash, with the count that orders them."""
    def run(batches):
        for batch in batches:
            grams = [g for g in _sets(batch["text"], words) if len(g)]
            if grams:
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                often = counts >= FREQUENT_IN_SPLIT
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                                 ["gram", "n"])
    found = (docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "gram").limit(ORDERED_GRAMS).toArrow())
    grams = found["gram"].to_numpy().view(np.uint64)
    at = np.argsort(grams)
    return grams[at], found["n"].to_numpy()[at]


def _prefixes(words: int, percent: int, order):
    """The first n-grams of each distinct set in the global order.

    A set of n elements shares at least ``percent`` of them with any partner, so
    the partner has one of the first n - ceil(n * percent / 100) + 1.
    """
    def run(batches):
        frequent, counts = order.value
        for batch in batches:
            grams_out, keys_out, sizes_out, seen = [], [], [], set()
            for grams in _sets(batch["text"], words):
                n = len(grams)
                key = _set_key(grams)[1]
                if not n or key in seen:
                    continue
                seen.add(key)
                rank = np.zeros(n, np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    rank = np.where(frequent[at] == grams, counts[at], 0)
                first = grams[np.argsort(rank, kind="stable")[:n - (n * percent + 99) // 100 + 1]]
                grams_out.append(first)
                keys_out.append(np.full(len(first), key, np.int64))
                sizes_out.append(np.full(len(first), n, np.int64))
            if grams_out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams_out).view(np.int64)),
                                                  pa.array(np.concatenate(keys_out)), pa.array(np.concatenate(sizes_out))],
                                                 ["gram", "key", "n"])
    return run


def _edges(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _bitmap_links(percent: int):
    def run(batches):
        for group in key_groups(batches, "block"):
            if len(group) < 2:
                continue
            n = group["n"].to_numpy()
            bits = [np.frombuffer(x, np.uint64) for x in group["bits"].to_pylist()]
            wide = np.array([len(x) for x in bits])
            tables = {w: np.zeros((len(bits), w), np.uint64) for w in set(wide.tolist())}
            # Widths are powers of two, so those of sets that link differ by less than 200 / percent.
            widths = {w: [v for v in tables if v <= w and 200 * v > percent * w] for w in tables}
            for i, x in enumerate(bits):
                for w in sorted(widths[len(x)], reverse=True):
                    # Halves of a bitmap laid over each other are the bitmap of half the size.
                    while len(x) > w:
                        x = x[:len(x) // 2] ^ x[len(x) // 2:]
                    tables[w][i] = x

            def linked(i, others):
                # Sets that link differ in at most (100 - percent) / (100 + percent) of both sizes' sum.
                both = n[others] + n[i]
                near = 100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])
                common = np.minimum(wide[others], wide[i])
                for w in widths[int(wide[i])]:
                    at = np.flatnonzero(near & (common == w))
                    apart = np.bitwise_count(tables[w][others[at]] ^ tables[w][i]).sum(1, dtype=np.int64)
                    near[at] = (100 + percent) * apart <= (100 - percent) * both[at]
                return near

            if links := spanning_links(group["known"].to_numpy(), linked):
                yield _edges(group["member"].to_numpy(), links)
    return run


def _verified_links(words: int, percent: int):
    def run(batches):
        for group in key_groups(batches, "block"):
            if len(group) < 2:
                continue
            sets = list(_sets(group["text"], words))
            n = np.array([len(s) for s in sets])
            grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
            at = np.argsort(grams, kind="stable")
            grams, owners = grams[at], owners[at]
            cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))

            def linked(i, others):
                overlap = np.zeros(len(sets), np.int64)
                for fragment in np.split(sets[i], np.searchsorted(sets[i], cuts)):
                    first, end = np.searchsorted(grams, fragment), np.searchsorted(grams, fragment, side="right")
                    long = end - first
                    steps = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
                    overlap += np.bincount(owners[np.repeat(first, long) + steps], minlength=len(sets))
                union = n[others] + n[i] - overlap[others]
                return 100 * overlap[others] >= percent * union

            if links := spanning_links(group["known"].to_numpy(), linked):
                yield _edges(group["member"].to_numpy(), links)
    return run
