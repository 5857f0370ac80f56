"""Line-first cleaning of texts: each line is judged by itself, and a text that loses too much is rejected.

Lines are what ``\\n`` separates. Three kinds of rules remove a line:

* punctuation: it ends no sentence and the next line does not go on in lower case,
  or it is full of symbols;
* navigation: separators such as ``|`` or ``>`` stand between its words;
* boilerplate: it repeats an earlier line, word sequences of the text or the same
  word over and over, is written in capitals, or is short and holds a phrase such as "privacy policy".

All rules look at one text only, so no text is shuffled and any number of tasks can work on a collection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark.llm.frames import document_runs, text_bytes
from ledger_spark.llm.hashing import RUN_BYTES, R, SPACES, byte_flags, byte_table, mixed, span_hashes, word_spans

PHRASES = ("all rights reserved", "click here", "cookie", "javascript", "log in", "lorem ipsum", "newsletter", "powered by",
           "privacy policy", "read more", "share on", "sign in", "sign up", "skip to content", "subscribe", "terms of use")
SYMBOLS = byte_flags(*b"#*$%&|<>")
MARKUP = byte_flags(*b"#*$%&|<>{}[]=~^_\\@+")
SEPARATORS = byte_flags(*b"|>/-*")
SENTENCE_ENDS = byte_flags(*b".!?:;")
#: What may follow the mark that ends a sentence: quotes and brackets.
CLOSERS = byte_flags(*b"\"')]")
#: First bytes of the three-byte characters among which are closing quotes, ellipses and full-width stops.
WIDE_MARKS = byte_flags(0xE2, 0xE3, 0xEF)
UPPER, LOWER = byte_flags(*range(65, 91)), byte_flags(*range(97, 123))
WINDOW = 8
#: A line counts for the first of these that removes it.
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of a line's characters or words."""

    symbols: float = 0.1
    separators: float = 0.1
    capitals: float = 0.6
    repeated: float = 0.5
    #: A phrase only counts in lines of up to this many words.
    phrase_words: int = 30
    phrases: tuple[str, ...] = PHRASES
    #: A text is rejected if it loses more than this share of its words.
    lost: float = 0.5


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules(),
                least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Remove faulty lines from whole texts and reject texts that are short, repetitive or lose too many words.

    Returns one row per input row, repeated ones too: ``id_col``; ``n_words``;
    ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines
    with a word that equal an earlier one); ``n_repeat_words`` (words in
    eight-word windows that occur twice or more); ``base_failed`` (under
    ``least_words`` words, or over ``most_repeated`` percent of them repeated);
    ``kept``, the verdict; ``cleaned``, the text without its faulty lines; and per
    rule the number of lines that it removed. Words are runs of characters other
    than ASCII white space. NULL and empty texts have no words and are rejected.
    """
    out = (f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           f"n_repeat_words long, base_failed boolean, kept boolean, cleaned string, {', '.join(f'{r} long' for r in RULES)}")
    phrases = re.compile(rb"\b(?:%s)\b" % (b"|".join(re.escape(p.encode()) for p in rules.phrases) or b"(?!)"))

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in document_runs(offsets, RUN_BYTES):
                columns = _clean(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], rules, phrases, least_words, most_repeated)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), *columns.values()], ["id", *columns])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between each two neighbouring bounds."""
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds]).astype(np.int64)


def _repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which words lie in a window that the same text holds twice or more."""
    out = np.zeros(len(words) + 1, np.int32)
    if len(words) < WINDOW:
        return out[:-1] > 0
    owner = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    grams = words
    for k in range(1, WINDOW):
        grams = grams[:-1] * np.uint64(R) + words[k:]
    inside = np.flatnonzero(owner[:len(grams)] == owner[WINDOW - 1:])
    grams = mixed(grams[inside] + owner[inside] * np.uint64(0xC2B2AE3D27D4EB4F))
    _, which, n = np.unique(grams, return_inverse=True, return_counts=True)
    found = inside[n[which] > 1]
    np.add.at(out, found, 1)
    np.add.at(out, np.minimum(found + WINDOW, len(words)), -1)
    return np.cumsum(out[:-1]) > 0


def _earlier_lines(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier one of their text."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    return out


def _clean(data: np.ndarray, edges: np.ndarray, rules: LineRules, phrases: re.Pattern, least_words: int,
           most_repeated: int) -> dict[str, pa.Array]:
    table = byte_table(fold_case=False)
    starts, ends = word_spans(data, edges)
    hashes = span_hashes(data, starts, ends, table)
    repeated = _repeated_words(hashes, np.searchsorted(starts, edges))
    chars = ((data & 0xC0) != 0x80) & ~SPACES[data]

    bounds = np.unique(np.concatenate([edges, np.flatnonzero(data == 10) + 1, [0]]))
    first, end = bounds[:-1], bounds[1:]
    owner = np.searchsorted(edges, first, side="right") - 1
    word_at = np.searchsorted(starts, bounds)
    words = np.diff(word_at)
    spoken = words > 0  # lines with a word
    stop = end - (data[end - 1] == 10) if len(end) else end
    copies = np.zeros(len(first), bool)
    copies[spoken] = _earlier_lines(span_hashes(data, first[spoken], stop[spoken], table), owner[spoken])

    size = np.maximum(_sums(chars, bounds), 1)
    upper, lower = _sums(UPPER[data], bounds), _sums(LOWER[data], bounds)
    lone = (ends - starts == 1) & SEPARATORS[data[starts]]
    again = repeated.copy()  # or the same word once more
    again[1:] |= hashes[1:] == hashes[:-1]
    faults = {
        "punctuation": (_without_end(data, starts, ends, word_at, owner, spoken) & (2 * (upper + lower) >= size))
        | (_sums(MARKUP[data], bounds) > rules.symbols * size),
        "navigation": np.diff(np.append(0, np.cumsum(lone))[word_at]) > rules.separators * words,
        "boilerplate": copies | (upper > rules.capitals * (upper + lower)) & (upper > 3)
        | (np.diff(np.append(0, np.cumsum(again))[word_at]) > rules.repeated * words),
    }
    said = np.array([m.start() for m in phrases.finditer(data.tobytes().lower())], np.int64)
    phrase = np.zeros(len(first), bool)
    phrase[np.searchsorted(bounds, said, side="right") - 1] = True
    faults["boilerplate"] |= phrase & (words <= rules.phrase_words)

    texts = len(edges) - 1
    removed, left = np.zeros(len(first), bool), {}
    for rule in RULES:
        here = faults[rule] & spoken & ~removed
        removed |= here
        left[rule] = pa.array(np.bincount(owner[here], minlength=texts))
    n_words = np.diff(np.searchsorted(starts, edges))
    n_repeated = np.bincount(np.searchsorted(edges, starts[repeated], side="right") - 1, minlength=texts)
    lost = np.bincount(owner[removed], words[removed], minlength=texts)
    failed = (n_words < least_words) | (100 * n_repeated > most_repeated * n_words)
    stays = np.repeat(~removed, end - first)
    sizes = np.append(0, np.cumsum(_sums(stays, edges))).astype(np.int32)
    cleaned = pa.StringArray.from_buffers(texts, pa.py_buffer(sizes), pa.py_buffer(data[stays]))
    return {
        "n_words": pa.array(n_words), "word_chars": pa.array(_sums(chars, edges)), "n_symbols": pa.array(_sums(SYMBOLS[data], edges)),
        "n_dup_lines": pa.array(np.bincount(owner[copies], minlength=texts)), "n_repeat_words": pa.array(n_repeated),
        "base_failed": pa.array(failed), "kept": pa.array(~failed & (lost <= rules.lost * n_words)), "cleaned": cleaned, **left}


def _without_end(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_at: np.ndarray, owner: np.ndarray,
                 spoken: np.ndarray) -> np.ndarray:
    """Lines in which no word ends a sentence, unless the text's next line with a word starts in lower case."""
    last = ends - 1
    last = np.where(CLOSERS[data[last]] & (last > starts), last - 1, last)
    wide = (data[last] >= 0x80) & WIDE_MARKS[data[np.maximum(last - 2, 0)]]
    out = spoken & (np.diff(np.append(0, np.cumsum(SENTENCE_ENDS[data[last]] | wide))[word_at]) == 0)
    lines = np.flatnonzero(spoken)
    goes_on = LOWER[data[starts[word_at[lines[1:]]]]] & (owner[lines[1:]] == owner[lines[:-1]])
    out[lines[:-1][goes_on]] = False
    return out
