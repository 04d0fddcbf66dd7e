"""Language identification by words first, then by ever shorter character n-grams.

A word or n-gram speaks for a language by ``log(1 + share / FLOOR)``, where ``share`` is its part of
all words or n-grams of that length in the language: its log frequency above a floor that all
languages have in common. A known word scores just that. A word that no language knows is cut into
n-grams, from the longest length down, until some n-gram is known; their scores add up, divided by
the length as each letter is in so many of them, and lowered for each step down. The scores of a
text's words add up to a posterior over the languages, all equally likely beforehand.

The model is fitted on a bounded sample of each language's documents. It keeps a bounded number of
words and n-grams, each only with the languages that have it, so it is small enough for every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# About how many labelled documents of each language are learned from.
TRAIN_DOCS = 5_000
# How many words, and how many n-grams of each length, are kept of a language, and of all languages together.
VOCABULARY = 30_000
MODEL_ENTRIES = 2_000_000
NGRAMS = (4, 3, 2, 1)
BACKOFF = 0.7
FLOOR = 1e-6

# Numbers that a worker remembers about words, and characters of text that it works on at once.
MEMORY_CELLS = 3_000_000
BLOCK_CHARS = 1_000_000

# Letters with the marks that belong to them.
WORD = r"\p{L}[\p{L}\p{M}]*"
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``entries[n]`` numbers the known n-grams (0: whole words).

    Entry ``e`` speaks for the languages ``speaks_for[starts[e]:starts[e + 1]]``, by ``scores`` at the same places.
    """

    languages: list[str]
    entries: dict[int, dict[str, int]]
    starts: np.ndarray
    speaks_for: np.ndarray
    scores: np.ndarray
    _memory: dict[str, int] = field(default_factory=dict, repr=False)
    _known: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_memory": {}, "_known": None}

    def _evidence(self, word: str) -> tuple[list[int], float]:
        """The entries that speak for a word, and the weight of each."""
        entry = self.entries[0].get(word)
        if entry is not None:
            return [entry], 1.0
        padded = f" {word} "
        for step, n in enumerate(NGRAMS, 1):
            found = self.entries[n]
            hits = [e for i in range(len(padded) - n + 1) if (e := found.get(padded[i:i + n])) is not None]
            if hits:
                return hits, BACKOFF ** step / n
        return [], 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word with its score in each language."""
        found = [self._evidence(w) for w in words]
        sizes = np.fromiter((len(hits) for hits, _ in found), np.int64, len(found))
        entry = np.fromiter((e for hits, _ in found for e in hits), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        weight = np.repeat(np.fromiter((w for _, w in found), float, len(found)), sizes)
        # every entry is a run of (language, score): lay all runs one after another
        runs = self.starts[entry + 1] - self.starts[entry]
        at = np.repeat(self.starts[entry] - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
        cell = np.repeat(word, runs) * len(self.languages) + self.speaks_for[at]
        flat = np.bincount(cell, np.repeat(weight, runs) * self.scores[at], len(words) * len(self.languages))
        return flat.reshape(len(words), len(self.languages))

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its posterior; ``und`` and 0 for a text without letters."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._predict_block(block)
                block, size = [], 0
        yield from self._predict_block(block)

    def _predict_block(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        import regex

        if not self.languages:
            yield from [(UNKNOWN, 0.0)] * len(texts)
            return
        find = regex.compile(WORD).findall
        counts = [Counter(find(t.lower())) for t in texts]
        memory = self._memory
        if self._known is None or len(memory) * len(self.languages) > MEMORY_CELLS:
            memory.clear()
            self._known = np.zeros((0, len(self.languages)))
        new = list(set().union(*counts).difference(memory))
        self._known = np.concatenate([self._known, self.word_scores(new)])
        memory.update(zip(new, range(len(memory), len(memory) + len(new))))
        for own in counts:
            if not own:
                yield UNKNOWN, 0.0
                continue
            rows = np.fromiter(map(memory.__getitem__, own), np.int64, len(own))
            scores = np.fromiter(own.values(), float, len(own)) @ self._known[rows]
            best = int(np.argmax(scores))
            yield self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _grams(word: Column) -> Column:
    """``array<struct<n, gram>>``: the word as n = 0, and its n-grams with a blank before and behind."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))

    def cut(n: int) -> Column:
        # a word has length + 2 characters with its blanks; single blanks are no n-grams
        first, last = (1, F.length(word) + 3 - n) if n > 1 else (2, F.length(word) + 1)
        starts = F.when(last >= first, F.sequence(F.lit(first), F.greatest(last, F.lit(first)))).otherwise(F.array())
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.substring(padded, i, F.lit(n)).alias("gram")))

    return F.concat(F.array(F.struct(F.lit(0).alias("n"), word.alias("gram"))), *map(cut, NGRAMS))


def fit_languages(labelled: DataFrame, train_docs: int = TRAIN_DOCS, vocabulary: int = VOCABULARY,
                  model_entries: int = MODEL_ENTRIES) -> LanguageModel:
    """Fit a model on rows of ``doc_id, text, lang``; rows without a text or language are left out.

    Of a language with more than ``train_docs`` rows, about that many are taken, by hash of id and
    text; a language with fewer is learned from all of them, however large the others are. N-grams
    are counted in all words of the sample. The ``vocabulary`` most frequent words, and as many
    n-grams of each length, are kept of each language, or fewer, so that all languages together
    keep at most ``model_entries``.
    """
    usable = labelled.where(F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sample = usable.where(F.col("text").isNotNull())
    shares = [F.lit(x) for lang, n in sizes.items() if n > train_docs for x in (lang, int(train_docs / n * (1 << 30)))]
    if shares:
        share = F.coalesce(F.try_element_at(F.create_map(*shares), F.col("lang")), F.lit(1 << 30))
        sample = sample.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"))).alias("word")) \
        .groupBy("lang", "word").agg(F.count("*").alias("count"))
    counted = words.select("lang", "count", F.explode(_grams(F.col("word"))).alias("g")) \
        .groupBy("lang", "g.n", "g.gram").agg(F.sum("count").alias("count"))
    kept = min(vocabulary, model_entries // ((len(NGRAMS) + 1) * max(1, len(sizes))))
    kind = Window.partitionBy("lang", "n")
    ranked = counted.withColumn("rank", F.row_number().over(kind.orderBy(F.col("count").desc(), "gram"))) \
        .withColumn("score", F.log1p(F.col("count") / F.sum("count").over(kind) / FLOOR))
    table = ranked.where(F.col("rank") <= kept).select("n", "gram", "lang", "score").toArrow() \
        .sort_by([("n", "ascending"), ("gram", "ascending"), ("lang", "ascending")])
    return _model(table)


def _model(table: pa.Table) -> LanguageModel:
    """The model of sorted rows ``n, gram, lang, score``."""
    lengths, grams = table["n"].to_pylist(), table["gram"].to_pylist()
    languages = sorted(set(table["lang"].to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    entries: dict[int, dict[str, int]] = {n: {} for n in (0, *NGRAMS)}
    starts = []
    for row, (n, gram) in enumerate(zip(lengths, grams)):
        if gram not in entries[n]:
            entries[n][gram] = len(starts)
            starts.append(row)
    return LanguageModel(languages, entries, np.array([*starts, table.num_rows]),
                         np.array([number[x] for x in table["lang"].to_pylist()], np.int64), table["score"].to_numpy())


def identify_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<lang: string, score: double>`` for ``text``: ``und`` and 0 when it is NULL or has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.predict(texts)), columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of the fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(spark, F.col("text"), model).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
