"""Language identification: known words first, shorter and shorter character n-grams for unseen ones."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Runs of word characters other than digits and the underscore.
WORDS = re.compile(r"[^\W\d_]+")
GRAM_LENGTHS = (4, 3, 2, 1)
#: Words beyond the vocabulary whose scores a task remembers, after which it starts anew.
REMEMBERED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language (a column of ``scores`` each); words and character n-grams name their row."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def score_word(self, word: str) -> np.ndarray:
        """A log score per language; all zero if not even single characters are known."""
        if (known := self.words.get(word)) is not None:
            return self.scores[known]
        for n in GRAM_LENGTHS:
            known = [row for gram in grams_of(word, n) if (row := self.grams.get(gram)) is not None]
            if known:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


def words_of(text: str) -> list[str]:
    """Lower-cased words in composed form."""
    return WORDS.findall(unicodedata.normalize("NFC", text).lower())


def grams_of(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked; a mark alone says nothing and is none."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Sorted words or n-grams, and their row of scores."""
    keys = sorted(set().union(*counts.values()))
    found = np.array([[counts[x][k] for x in languages] for k in keys], float).reshape(len(keys), len(languages)) + 0.5
    return keys, np.log(found / found.sum(axis=0))


def _lowest_hashes(ids: DataFrame, wanted: int) -> DataFrame:
    """Rows that can be among the ``wanted`` lowest hashes of their language, so that ranking never sorts a whole one."""
    part = F.shiftright(F.xxhash64("id"), 48)
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (ids.groupBy("lang", part.alias("part")).agg(F.count("*").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < wanted)
            .groupBy("lang").agg(F.max("part").alias("last")))
    return ids.join(F.broadcast(last), "lang").where(part <= F.col("last")).select("id", "lang")


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  docs_per_language: int = 2000, words_per_language: int = 20_000) -> LanguageModel:
    """Count words per language on a bounded sample of labelled texts.

    The sample holds up to ``docs_per_language`` whole texts of each language,
    chosen by a hash of their id. The ``words_per_language`` most frequent words
    make the vocabulary; their character n-grams, weighted by word frequency,
    serve unseen words. Rows with a NULL text or language are not used.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    ids = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sample = (_lowest_hashes(ids, docs_per_language)
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= docs_per_language)
              .select("id", "lang").distinct())
    texts = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches):
        for batch in batches:
            found = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found[lang].update(w for w in words_of(text) if any(map(str.isalpha, w)))
            rows = [(lang, w, n) for lang, words in found.items() for w, n in words.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "word", "n"])

    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    table = (texts.join(sample, ["id", "lang"], "left_semi").select("lang", "text")
             .mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= words_per_language)
             .select("lang", "word", "n").toArrow())
    words: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in zip(*(table[c].to_pylist() for c in ("lang", "word", "n"))):
        words[lang][word] = n
    languages = sorted(words)
    names, scores = _log_frequencies(words, languages)
    rows, grams = dict(zip(names, range(len(names)))), {}
    scores = [scores]
    for length in GRAM_LENGTHS:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang in languages:
            for word, n in words[lang].items():
                for gram in grams_of(word, length):
                    counts[lang][gram] += n
        names, found = _log_frequencies(counts, languages)
        first = sum(map(len, scores))
        grams |= zip(names, range(first, first + len(names)))
        scores.append(found)
    return LanguageModel(languages, rows, grams, np.concatenate(scores))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Predicted language of a text as struct<lang_pred: string, score: double, known: double>; see ``identify_language``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(shared.value)
        for texts in batches:
            yield pd.DataFrame([predictor.predict(t or "") for t in texts], columns=["lang_pred", "score", "known"])

    return predict(text)


class Predictor:
    """Applies a model to texts and remembers the scores of words that its vocabulary lacks."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places = dict(self.model.words)
        self.scores = np.concatenate([self.model.scores[:len(self.places)], np.zeros((1024, len(self.model.languages)))])

    def predict(self, text: str) -> tuple[str, float, float]:
        words = words_of(text)
        if not words or not self.model.languages:
            return UNKNOWN, 0.0, 0.0
        if len(self.places) > len(self.model.words) + REMEMBERED:
            self.forget()
        for word in set(words).difference(self.places):
            place = self.places[word] = len(self.places)
            if place == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            # Some word characters, such as a superscript digit, are no letters and say nothing.
            self.scores[place] = self.model.score_word(word) if any(map(str.isalpha, word)) else np.nan
        found = self.scores[[self.places[w] for w in words]]
        found = found[~np.isnan(found[:, 0])]
        if not len(found):
            return UNKNOWN, 0.0, 0.0
        total = found.sum(0)
        best = int(total.argmax())
        return self.model.languages[best], 1 / math.fsum(np.exp(total - total[best])), float(found.any(1).mean())


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text from its words alone.

    Returns one row per input row: ``id_col``, ``lang_pred``, ``score``, the
    share of the predicted language in the total likelihood (0 to 1; of equal
    languages the first by name), and ``known``, the share of words of which the
    model knows at least a letter. NULL texts and texts without a letter get
    ``und``, 0 and 0, as does everything if the model knows no language.
    """
    found = language_of(F.col(text_col), model)
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.lang_pred", "found.score", "found.known")
