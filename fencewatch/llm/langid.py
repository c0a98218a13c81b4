"""Language identification that looks words up first and backs off to character n-grams.

A word seen in training scores each language by the word's log frequency
there.  Any other word is covered from its start by the longest n-grams that
training has seen, each scored by its log frequency among n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencewatch.llm.packing import few_rows_at_once
from fencewatch.llm.text import fold_of, read_documents, rows
from fencewatch.sources.tables import run_folder, write_version

WORDS = re.compile(r"[^\W\d_]+")
LONGEST_NGRAM = 5
WORDS_AT_ONCE = 10_000  # words have many n-grams in common, which are counted together
UNKNOWN = "und"
SCORE_TYPE = "struct<lang: string, score: double, known: boolean>"


@dataclass
class LanguageModel:
    """Log frequencies per language of words and n-grams; row i of a table belongs to entry i."""

    langs: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    ngrams: dict[str, int]
    ngram_logs: np.ndarray


class Scorer:
    """Scores whole texts; remembers up to ``memory`` words that training has not seen."""

    def __init__(self, model: LanguageModel, memory: int = 200_000):
        self.model, self.known = model, len(model.words)
        self.rows = dict(model.words)
        self.logs = np.zeros((self.known + memory, len(model.langs)))
        self.logs[: self.known] = model.word_logs

    def _back_off(self, word: str) -> np.ndarray:
        word, at, total = f"<{word}>", 0, np.zeros(len(self.model.langs))
        while at < len(word):
            for size in range(LONGEST_NGRAM, 0, -1):
                part = word[at : at + size]
                row = self.model.ngrams.get(part)
                if row is not None and at + size <= len(word):
                    if part not in "<>":  # the start or end of a word alone says nothing
                        total += self.model.ngram_logs[row]
                    break
            at += size
        return total

    def _row(self, word: str) -> int:
        row = self.rows.get(word)
        if row is None:
            row = self.rows[word] = len(self.rows)
            self.logs[row] = self._back_off(word)
        return row

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether training has seen any part of the text."""
        words = WORDS.findall((text or "").lower())
        if not self.model.langs or not any(word.isalpha() or any(map(str.isalpha, word)) for word in words):
            return UNKNOWN, 0.0, False
        total = np.zeros(len(self.model.langs))
        for start in range(0, len(words), 50_000):
            block = words[start : start + 50_000]
            if len(self.rows) + len(block) > len(self.logs):
                self.rows = dict(self.model.words)
            total += self.logs[np.fromiter(map(self._row, block), np.int64, len(block))].sum(axis=0)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.model.langs[best], float(chances[best] / chances.sum()), bool(total.any())


def _counts(batches: Iterator[pa.RecordBatch], split) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in rows([batch], "lang", "text"):
            counts.setdefault(lang, Counter()).update(split(text))
        flat = [(lang, part, n) for lang, own in counts.items() for part, n in own.items()]
        langs, parts, n = zip(*flat) if flat else ((), (), ())
        yield pa.record_batch(
            {"lang": pa.array(langs, pa.string()), "text": pa.array(parts, pa.string()), "n": pa.array(n, pa.int64())}
        )


def _ngrams(word: str) -> list[str]:
    word = f"<{word}>"
    return [word[i : i + n] for n in range(1, LONGEST_NGRAM + 1) for i in range(len(word) - n + 1)]


def _log_frequencies(counts: DataFrame, langs: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The frequent entries of each language, ``most`` in all, and their smoothed log frequencies in every language.

    Each language has the same share of the entries, however few texts teach it.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "text"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= most // len(langs)).select("text").distinct()
    per_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(langs)]
    top = counts.join(frequent, "text", "left_semi").groupBy("text").agg(*per_lang).orderBy("text").toArrow()
    n = np.array([top[f"n{i}"].to_numpy() for i in range(len(langs))], float).T.reshape(-1, len(langs)) + 0.5
    return {text: i for i, text in enumerate(top["text"].to_pylist())}, np.log(n / n.sum(axis=0))


def train(docs: DataFrame, sample_docs: int = 20_000, max_words: int = 100_000, max_ngrams: int = 150_000) -> LanguageModel:
    """Fit a model on the labelled documents outside fold 0.

    At most about ``sample_docs`` documents are used, shared equally by the
    languages and chosen by a hash of doc_id; the model keeps the most frequent
    words and n-grams of each language.  Rows without lang, text or doc_id teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold_of(F.col("doc_id")) != 0))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, sample_docs / len(langs) / size).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    words = chosen.mapInArrow(lambda b: _counts(b, lambda text: WORDS.findall(text.lower())), "lang string, text string, n long")
    words = words.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    words = write_version(words, run_folder(docs.sparkSession, "language_words"))
    ngrams = words.select("lang", "text").mapInArrow(lambda b: _counts(b, _ngrams), "lang string, text string, n long")
    ngrams = ngrams.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    with few_rows_at_once(docs.sparkSession, WORDS_AT_ONCE):
        ngrams = write_version(ngrams, run_folder(docs.sparkSession, "language_ngrams"))
    return LanguageModel(langs, *_log_frequencies(words, langs, max_words), *_log_frequencies(ngrams, langs, max_ngrams))


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """(lang, score, known) of a text column: the likeliest language and its probability among those learned.

    Every word of the text counts; ``known`` says whether training has seen any
    part of it, without which all languages are equally likely.  A text that is NULL or has no letter is
    ``und`` with score 0, as is any text when nothing was learned.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORE_TYPE)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for batch in batches:
            found = [scorer(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array((row[i] for row in found), kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                ["lang", "score", "known"],
            )

    return identify(text.cast("string"))


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents written in one of the languages they teach; texts without letters or evidence go."""
    found = language(docs.sparkSession, train(docs), F.col("text"))
    return docs.where(found["known"] & (found["score"] >= min_score))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; held_out marks those that training never used."""
    docs = read_documents(spark, root)
    found = language(spark, train(docs), F.col("text"))
    return (
        docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
    )
