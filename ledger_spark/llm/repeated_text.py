"""Removal of byte strings that repeat across a collection, by column-wise suffix sorting.

Every string of ``length`` bytes is assigned an anchor: the gram in it with the
smallest hash. Equal strings have equal anchors at equal offsets, so only
neighbourhoods of anchors that occur more than once can repeat. These pieces
meet by anchor. There they are lined up at the anchor and sorted as a
collection: each round inserts one symbol of every piece, from right to left,
and updates the order of all suffixes (their column of the Burrows-Wheeler
transform) and the common prefix of neighbours. Neighbours with a common prefix
of ``length`` start the same string. The strings around an anchor with very many
pieces are told apart by their digests instead, and spread by them. Spark's shuffle files take the place of the
external files between the rounds' inputs; the columns of one batch of pieces
fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_spark.llm.frames import document_runs, text_bytes
from ledger_spark.llm.hashing import byte_table, gram_hashes, mixed

GRAM = 24
#: Pieces sorted together. Those of one anchor are never separated; if it has more, they are compared string by string.
BATCH_PIECES = 20_000
#: Bytes of text whose anchors are chosen at once; the working arrays take some hundred times as much.
RUN_BYTES = 1 << 18
#: Bytes of pieces that a task holds before it passes them on.
HELD_BYTES = 1 << 22
#: Fills columns outside a piece. The byte never occurs in UTF-8.
NOTHING = 0xFF
NO_ID = 2**63 - 1
PIECE = ["anchor", "digest", "id", "version", "start", "lead", "end", "body"]
SPANS = "array<struct<start:long,end:long>>"


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                whole_characters: bool = False, carry: Sequence[str] = (), together: int = BATCH_PIECES) -> DataFrame:
    """Remove each byte of a text covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one; strings are compared on the input and never cross documents. Returns
    one row per input row: ``id_col``, ``n_bytes``, ``spans`` (removed byte
    ranges, merged and in order) and ``kept`` (remaining bytes as binary), and the
    columns named in ``carry``. With ``whole_characters`` a character that is
    removed in part stays, so that ``kept`` is valid UTF-8. NULL texts count as empty. Rows repeated with the same id and text are one
    document and get the same result; NULL ids come last. The pieces of an anchor
    that occurs more than ``together`` times are not held in one task; this moves
    work, not results.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # No constant column here: the optimiser would drop it from some of the joins below, which then shuffle the texts anew.
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("version"), text.alias("text"), F.struct(*(carry or [F.col(text_col).isNull()])).alias("rest"))
    key = ["id", "version"]

    # All of a text that equals an earlier document's is repeated, so only the first of equal texts is searched.
    firsts = rows.groupBy(F.unhex(F.md5("text"))).agg(F.min("id").alias("id"), F.min("version").alias("version"))
    firsts = firsts.select(*key, F.lit(True).alias("first"))
    anchors = rows.join(firsts, key, "left_semi").mapInArrow(_anchor_counts(length), "anchor long, id long, version long, n long")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(
        "anchor", F.when(F.col("n") > together, F.col("anchor")).alias("crowded"))
    marks = anchors.join(repeated, "anchor").groupBy(*key).agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set("crowded").alias("crowded"))
    pieces = rows.join(marks, key, "left").where("anchors IS NOT NULL").mapInArrow(
        _pieces(length), "anchor long, digest long, id long, version long, start long, lead int, end long, body binary")
    spans = (pieces.repartition("anchor").sortWithinPartitions("anchor", "digest", "id", "version", "start")
             .mapInArrow(_repeats(length), "id long, version long, start long, end long")
             .groupBy(*key).agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    schema = StructType.fromDDL(f"id long, n_bytes long, spans {SPANS}, kept binary").add(rows.schema["rest"])
    size = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    found = rows.join(firsts, key, "left").join(spans, key, "left").select(
        *key, "text", "rest", F.when(F.col("first").isNull() & (size >= length), whole).otherwise(F.col("spans")).alias("spans"))
    cut = found.mapInArrow(_without_spans(whole_characters), schema)
    return cut.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_bytes", "spans", "kept",
                      *(F.col("rest")[c].alias(c) for c in carry))


def _windows(offsets: np.ndarray, length: int):
    """Runs of whole documents (first, edges), and windows over longer ones that overlap so that each holds whole strings."""
    for a, b in document_runs(offsets, RUN_BYTES):
        if offsets[b] - offsets[a] <= 2 * RUN_BYTES:
            yield a, offsets[a:b + 1]
        else:
            for start in range(int(offsets[a]), int(offsets[b]) - length + 1, RUN_BYTES):
                yield a, np.array([start, min(start + RUN_BYTES + length - 1, offsets[b])])


def _runs(batch: pa.RecordBatch, length: int):
    """Per run of documents: bytes, and for each stretch of strings with one anchor its document, where that starts, start, end and anchor."""
    data, offsets = text_bytes(batch["text"])
    table = byte_table(fold_case=False)
    width = length - GRAM + 1
    for a, edges in _windows(offsets, length):
        base = edges[0]
        text = data[base:edges[-1]]
        edges = edges - base
        if len(text) < length:
            continue
        grams = gram_hashes(text, GRAM, table)
        # Upper half: hash; lower half: position, so that the leftmost of equal grams wins.
        low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[:span - width], low[width - span:])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:len(at)]
        inside = np.arange(len(at)) + length <= edges[owner + 1]
        change = np.ones(len(at) + 1, bool)
        change[1:-1] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
        cuts = np.flatnonzero(change)
        first, end = cuts[:-1], cuts[1:]
        whole = inside[first]
        first, end = first[whole], end[whole]
        yield text, a + owner[first], offsets[a + owner[first]] - base, first, end, at[first], grams[at[first]].view(np.int64)


def _anchor_counts(length: int):
    def run(batches):
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for _, owner, _, _, _, _, anchor in _runs(batch, length):
                # Once per document and anchor, with the number of times.
                at = np.lexsort((anchor, owner))
                owner, anchor = owner[at], anchor[at]
                cuts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])))[:len(owner)]
                n = np.diff(np.append(cuts, len(owner)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[cuts]), pa.array(ids[owner[cuts]]), pa.array(versions[owner[cuts]]), pa.array(n)],
                    ["anchor", "id", "version", "n"])
    return run


def _pieces(length: int):
    """The text around each repeated anchor: all strings that have it, and how far before it they start.

    Of equal pieces that come out together only the first keeps its text. The others repeat
    it as a whole; they go along without text and without their anchor, so that
    a passage in very many documents does not fill one partition. Crowded anchors'
    pieces are taken apart into strings (see ``_strings``).
    """
    def run(batches):
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            marks, crowds = batch["anchors"], np.unique(batch["crowded"].flatten().to_numpy())
            marked, mark_at = marks.flatten().to_numpy(), np.append(0, np.cumsum(marks.value_lengths().to_numpy()))
            bodies, parts, held = [], [], 0
            for text, owner, edge, first, end, at, anchor in _runs(batch, length):
                here = np.zeros(len(owner), bool)
                for doc in np.unique(owner).tolist():
                    a, b = np.searchsorted(owner, [doc, doc + 1])
                    here[a:b] = np.isin(anchor[a:b], marked[mark_at[doc]:mark_at[doc + 1]])
                crowded = here & np.isin(anchor, crowds)
                if crowded.any():
                    yield _strings(text, ids[owner[crowded]], versions[owner[crowded]], edge[crowded], first[crowded], end[crowded], length)
                here &= ~crowded
                owner, edge, first, end, at, anchor = (x[here] for x in (owner, edge, first, end, at, anchor))
                raw = text.tobytes()
                bodies += [raw[s:e] for s, e in zip(first.tolist(), (end - 1 + length).tolist())]
                parts.append(np.stack([anchor, ids[owner], versions[owner], first - edge, at - first]))
                held += int((end - first).sum()) + length * len(first)
                if held > HELD_BYTES:
                    yield _whole_pieces(bodies, np.concatenate(parts, 1))
                    bodies, parts, held = [], [], 0
            if bodies:
                yield _whole_pieces(bodies, np.concatenate(parts, 1))
    return run


def _whole_pieces(bodies: list[bytes], table: np.ndarray) -> pa.RecordBatch:
    anchor, owner, version, start, lead = table
    earliest: dict[tuple[bytes, int], int] = {}
    copies, places = np.zeros(len(bodies), bool), list(zip(owner.tolist(), version.tolist(), start.tolist()))
    for i in np.lexsort((start, version, owner)).tolist():
        first = earliest.setdefault((bodies[i], int(lead[i])), i)
        copies[i] = places[first] != places[i]
    sizes = np.array([len(x) for x in bodies], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(copies, _spread(owner, start), anchor)), pa.array(np.zeros(len(bodies), np.int64)), pa.array(owner),
         pa.array(version), pa.array(start), pa.array(lead.astype(np.int32)), pa.array(start + sizes),
         pa.array(bodies, pa.binary(), mask=copies)], PIECE)


def _spread(owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that deal rows evenly, for those that need not meet any other."""
    return mixed((owner ^ start).view(np.uint64)).view(np.int64)


def _strings(text: np.ndarray, owner: np.ndarray, version: np.ndarray, edge: np.ndarray, first: np.ndarray, end: np.ndarray,
             length: int) -> pa.RecordBatch:
    """Every string of some stretches of a run by two hashes, one of which takes the anchor's place.

    Of equal strings only the first keeps its hashes and gets an empty text. The
    others are repeats already and go along like equal pieces, neighbours as one.
    """
    size = end - first
    at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    owner, version, start = (np.repeat(x, size) for x in (owner, version, -edge))
    start = start + at
    low, high = (gram_hashes(text, length, table)[at].view(np.int64) for table in (byte_table(False), byte_table(False)[::-1]))
    order = np.lexsort((start, version, owner, high, low))
    new = np.append(True, (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1]))
    source = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    same = (owner[source] == owner[order]) & (version[source] == version[order]) & (start[source] == start[order])
    kept, rest = order[same], np.sort(order[~same])  # rows repeated with their id keep their strings too

    cut = np.flatnonzero(np.append(True, (owner[rest][1:] != owner[rest][:-1]) | (version[rest][1:] != version[rest][:-1])
                                   | (start[rest][1:] != start[rest][:-1] + 1)))[:len(rest)]
    begin, last = rest[cut], rest[np.append(cut[1:], len(rest))[:len(cut)] - 1]
    both = np.concatenate([kept, begin])
    empty = np.zeros(len(both), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([low[kept], _spread(owner[begin], start[begin])])), pa.array(np.concatenate([high[kept], empty[:len(begin)]])),
         pa.array(owner[both]), pa.array(version[both]), pa.array(start[both]), pa.array(empty.astype(np.int32)),
         pa.array(np.concatenate([start[kept], start[last]]) + length),
         pa.array([b""] * len(kept) + [None] * len(begin), pa.binary())], PIECE)


def _later_strings(batch: pa.RecordBatch, head: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Strings of a sorted batch that are not the first with their digest; ``head`` is the last first one, if any."""
    rows = np.concatenate([head, np.stack([batch[c].to_numpy() for c in PIECE[:5]])], 1)
    new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0))
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (rows[2:] != rows[2:, first]).any(0)[head.shape[1]:]
    return batch.filter(pa.array(later)).select(["id", "version", "start", "end"]), rows[:, first[-1:]]


def _repeats(length: int):
    """Ranges of the strings in a partition's pieces that start earlier too."""
    def run(batches):
        held, rows, head = [], 0, np.zeros((5, 0), np.int64)
        for batch in batches:
            copies = batch["body"].is_null()
            yield batch.filter(copies).select(["id", "version", "start", "end"])
            batch = batch.filter(pc.invert(copies))
            strings = pc.equal(pc.binary_length(batch["body"]), 0)
            if pc.any(strings).as_py():
                later, head = _later_strings(batch.filter(strings), head)
                yield later
                batch = batch.filter(pc.invert(strings))
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            if rows < BATCH_PIECES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table["anchor"].to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                yield _repeated_ranges(table.slice(0, last), length)
            held, rows = table.slice(last).to_batches(), len(table) - last
        if held:
            yield _repeated_ranges(pa.Table.from_batches(held).combine_chunks(), length)
    return run


def _repeated_ranges(pieces: pa.Table, length: int) -> pa.RecordBatch:
    pieces = pieces.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
    ids, versions, start = (pieces[c].to_numpy() for c in ("id", "version", "start"))
    lead = pieces["lead"].to_numpy().astype(np.int64)
    data, offsets = text_bytes(pieces["body"])
    size = np.diff(offsets)
    reach = int(lead.max())
    columns = np.full((reach + int((size - lead).max()), len(ids)), NOTHING, np.uint8)
    row = np.repeat(np.arange(len(ids)), size)
    columns[np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1] + lead, size) + reach, row] = data[offsets[0]:offsets[-1]]

    same = (ids[1:] == ids[:-1]) & (versions[1:] == versions[:-1]) & (start[1:] == start[:-1])
    place = np.append(0, np.cumsum(~same))  # repeated input rows share a place
    found_piece, found_start = [], []
    for column, order, common in suffix_columns(columns, length):
        if column > reach:
            continue
        equal = common >= length
        if not equal.any():
            continue
        heads = np.flatnonzero(~equal)
        first = np.minimum.reduceat(place[order], heads)
        later = order[place[order] > np.repeat(first, np.diff(np.append(heads, len(order))))]
        found_piece.append(later)
        found_start.append(start[later] + lead[later] + column - reach)
    piece = np.concatenate([*found_piece, np.zeros(0, np.int64)])
    begin = np.concatenate([*found_start, np.zeros(0, np.int64)])
    at = np.lexsort((begin, piece))
    piece, begin = piece[at], begin[at]
    new = np.append(True, (piece[1:] != piece[:-1]) | (begin[1:] != begin[:-1] + 1))[:len(piece)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(piece))[:len(heads)] - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[piece[heads]]), pa.array(versions[piece[heads]]),
                                       pa.array(begin[heads]), pa.array(begin[tails] + length)],
                                      ["id", "version", "start", "end"])


def suffix_columns(columns: np.ndarray, limit: int):
    """Sort the suffixes that start in each column, from the last column to the first.

    ``columns[c, j]`` is symbol ``c`` of string ``j``. A round puts one symbol
    before every suffix of the last round: a stable sort by that symbol gives the
    new order, and the common prefix of two new neighbours with one symbol is one
    more than the least common prefix between their old places. Yields (column,
    order, common), with ``common[i]`` the common prefix of ``order[i]`` and its
    predecessor, counted up to ``limit``.
    """
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n, np.int16)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        least = _range_minimum(common, moved[:-1] + 1, moved[1:] + 1, (symbols[1:] == symbols[:-1]) & (symbols[1:] != NOTHING))
        common = np.append(np.int16(0), least)
        np.minimum(common, limit, out=common)
        yield column, order, common


def _range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """One more than the minimum of ``values[first:end]`` where ``wanted``, else 0."""
    out = np.zeros(len(first), np.int16)
    at = np.flatnonzero(wanted)
    first, end = first[at], end[at]
    level = np.frexp((end - first).astype(np.float64))[1] - 1
    table, span = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        out[at[here]] = np.minimum(table[first[here]], table[end[here] - span]) + 1
        table = np.minimum(table[:-span], table[span:]) if len(table) > span else table
        span *= 2
    return out


def _without_spans(whole_characters: bool):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            spans, kept = [], []
            for found, first, end in zip(batch["spans"], offsets[:-1].tolist(), offsets[1:].tolist()):
                text, found = data[first:end].tobytes(), found.as_py()
                merged, parts, at = [], [], 0
                for s in sorted(found or (), key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                if whole_characters:
                    merged = [s for s in (_to_characters(text, s) for s in merged) if s["start"] < s["end"]]
                for s in merged:
                    parts.append(text[at:s["start"]])
                    at = s["end"]
                spans.append(merged)
                kept.append(b"".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary()), batch["rest"]],
                ["id", "n_bytes", "spans", "kept", "rest"])
    return run


def _to_characters(text: bytes, span: dict) -> dict:
    """Shrink a span to whole characters; bytes 0x80 to 0xBF continue one."""
    start, end = span["start"], span["end"]
    while start < end and 0x80 <= text[start] < 0xC0:
        start += 1
    while start < end < len(text) and 0x80 <= text[end] < 0xC0:
        end -= 1
    return {"start": start, "end": end}
