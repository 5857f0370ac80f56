"""Near-duplicate vectors by cross-polytope hashing, with every candidate pair verified.

A vector is turned by random signs and a fast Hadamard transform, three times
over. The axis nearest to the result, with its sign, is its hash. Vectors at a
small angle often share it. Several hashes make a bucket; a vector also goes into
the buckets of its second nearest axes, and all is repeated in several tables.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark.llm.components import connected_components, in_blocks
from ledger_spark.llm.frames import key_groups, stored
from ledger_spark.llm.hashing import mixed

SEED = 20240229
PROBES = 3
#: Vectors compared with each other at once.
TILE = 1024


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once per row of ``signs``; the width is a power of two."""
    for row in signs:
        vectors = vectors * row
        step = 1
        while step < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), -1)
            step *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """``PROBES`` buckets of each vector in each table: array of (vector, table, probe).

    The first has the nearest axis of every hash; the others have the second
    nearest in the one or two hashes where it comes closest to the nearest.
    """
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(SEED)
    rows = np.arange(len(vectors))
    out = np.zeros((len(vectors), tables, PROBES), np.uint64)
    for table in range(tables):
        best, second, loss = [], [], []
        for _ in range(hashes):
            turned = rotated(padded, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            axis = size.argmax(1)
            best.append(2 * axis + (turned[rows, axis] > 0))
            top = size[rows, axis]
            size[rows, axis] = -1
            axis = size.argmax(1)
            second.append(2 * axis + (turned[rows, axis] > 0))
            loss.append((top - size[rows, axis]) / np.maximum(top, 1e-300))
        order = np.argsort(loss, axis=0, kind="stable")
        for probe in range(PROBES):
            key = np.full(len(vectors), table + 1, np.uint64)
            for h in range(hashes):
                swapped = (probe > 0) & (order[min(probe, hashes) - 1] == h)
                key = mixed(key * np.uint64(1_000_003) + np.where(swapped, second[h], best[h]).astype(np.uint64))
            out[:, table, probe] = key
    return out


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.98, tables: int = 8, hashes: int = 2) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine``.

    No link below the threshold is made; a true one is missed only if its two
    vectors share no bucket in any table. Equal vectors are found by digest and go
    on as one. Buckets have no size limit: large ones are cut into blocks that
    still bring every pair together. Returns one row per input row: ``id_col``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own).
    Vectors that are NULL, empty or zero or hold a NULL or non-finite number, and
    those without a label, link with nothing. Only vectors of one length compare.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                                 F.col(vector_col).cast("array<double>").alias("vector"))
                  .mapInArrow(_unit_vectors, "id long, digest binary, unit binary"))
    classes = stored(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("rep"), F.count("*").alias("n"), F.first("unit").alias("unit")).where("rep IS NOT NULL"))
    hashed = stored(classes.mapInArrow(_buckets(tables, hashes), "rep long, n long, unit binary, keys array<long>"))
    # Only ids and hashes are dealt to buckets; vectors follow where a bucket has more than one.
    placed = hashed.select("rep", F.explode(F.array_distinct("keys")).alias("bucket"))
    shared = placed.groupBy("bucket").count().where("count > 1")
    blocks = in_blocks(placed.join(shared, "bucket", "left_semi"), "bucket", "rep", F.lit(1), 16 * TILE).join(hashed, "rep")
    found = stored(blocks.repartition("block").sortWithinPartitions("block")
                   .mapInArrow(_links(cosine, tables), "a long, b long, n long"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("others"))
    components = connected_components(found.where("a <> b"))
    named = (classes.join(counts, F.col("rep") == F.col("a"), "left").join(components, F.col("rep") == F.col("vertex"), "left")
             .select("digest", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    component = F.coalesce("component", "id")
    return rows.select("id", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _unit_vectors(batches):
    """Each usable vector at unit length, and a digest of label and vector; else NULL."""
    for batch in batches:
        digests, units = [], []
        for label, values in zip(batch["label"].to_pylist(), batch["vector"]):
            vector = np.zeros(0) if values.as_py() is None else values.values.to_numpy(zero_copy_only=False).astype(float)
            largest = np.abs(vector).max(initial=0)
            if label is None or not 0 < largest < np.inf:
                digests.append(None)
                units.append(None)
                continue
            scaled = vector / largest  # neither overflows nor vanishes when squared
            digests.append(blake2b((vector + 0.0).tobytes() + label.encode(), digest_size=16).digest())
            units.append((label.encode(), scaled / np.sqrt((scaled * scaled).sum())))
        packed = [None if u is None else u[1].tobytes() + blake2b(u[0], digest_size=8).digest() for u in units]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()), pa.array(packed, pa.binary())],
                                         ["id", "digest", "unit"])


def _buckets(tables: int, hashes: int):
    """The buckets of each vector; vectors of other labels or lengths have other buckets."""
    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch["unit"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                raw = np.frombuffer(b"".join(some["unit"].to_pylist()), np.uint64).reshape(len(some), -1)
                vectors, label = raw[:, :-1].copy().view(float), raw[:, -1]
                keys = bucket_keys(vectors, tables, hashes)
                keys = mixed(keys + (label * np.uint64(31) + np.uint64(size))[:, None, None]).reshape(len(some), -1)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([some["rep"], some["n"], some["unit"], lists], ["rep", "n", "unit", "keys"])
    return run


def _links(cosine: float, tables: int):
    """Verified links of each block: spanning edges (a, b, 0), and per vector a the number of rows it links with (a, a, n).

    A pair that shares several buckets counts in the one with the smallest key.
    """
    def run(batches):
        for group in key_groups(batches, "block"):
            m = len(group)
            if m < 2:
                continue
            rep, n, part, other = (group[c].to_numpy() for c in ("rep", "n", "part", "other"))
            bucket = group["bucket"].to_numpy().view(np.uint64)
            unit = np.frombuffer(b"".join(group["unit"].to_pylist()), float).reshape(m, -1)[:, :-1]
            keys = pc.list_flatten(group["keys"]).to_numpy().view(np.uint64).reshape(m, tables, PROBES)
            links, first = np.zeros(m, np.int64), np.full(m, -1)
            edges = []
            for a in range(0, m, TILE):
                for b in range(a, m, TILE):
                    i, j = np.nonzero(unit[a:a + TILE] @ unit[b:b + TILE].T >= cosine)
                    i, j = i + a, j + b
                    fits = (i < j) & ((part[i] != part[j]) | (part[i] == other[i]))
                    i, j = i[fits], j[fits]
                    for at in range(0, len(i), 1 << 16):
                        x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                        shared = (keys[x][:, :, :, None] == keys[y][:, :, None, :]).any(3)
                        here = np.where(shared, keys[x], np.uint64(2**64 - 1)).min((1, 2)) == bucket[x]
                        x, y = x[here], y[here]
                        np.add.at(links, x, n[y])
                        np.add.at(links, y, n[x])
                        edges.append(np.stack([x, y]))
            if edges:
                x, y = np.concatenate(edges, 1)
                x, y = _forest(m, x, y)
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(rep[x], rep[hit])), pa.array(np.append(rep[y], rep[hit])),
                     pa.array(np.append(np.zeros(len(x), np.int64), links[hit]))], ["a", "b", "n"])
    return run


def _forest(m: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each item to the smallest of its group."""
    low = np.arange(m)
    while True:
        least = np.minimum(low[x], low[y])
        new = low.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    linked = np.flatnonzero(low != np.arange(m))
    return linked, low[linked]
