"""Spelling variants: words one edit away from a far more frequent word.

Two words one edit apart agree before their first difference and after it, so
they share a long start, a long end, or a piece of both.  Words are dealt out
by those pieces, and each small group is searched with a bit-sliced index: one
integer per (position, letter) has a bit for every word with that letter
there.  A word is compared with its whole group at once, by narrowing the set
of words without an error and three sets of words with one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm.text import read_documents, rows, texts
from fencewatch.sources.tables import run_folder, write_version

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHORTEST = 7
# A word of another is a variant when that one is at least this many times as frequent.
TIMES = 10
INDEX_WORDS = 4096
GROUP_WORDS = 50_000
COUNTED_AT_ONCE = 200_000


def count_runs(docs: DataFrame, damage_every: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs, A to Z lower-cased, in all whole texts.

    With ``damage_every``, every such-th pair of document and word, picked by
    a checksum, loses one letter first: this plants typing errors that a test
    of the grouping can count on.  Words under ``shortest`` letters are left
    out.  NULL texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
            total.clear()
            return out

        for doc_id, text in (row for batch in batches for row in rows([batch], "doc_id", "text")):
            prefix = zlib.crc32(f"{doc_id}:".encode())
            for word, n in Counter(LETTERS.findall((text or b"").decode(errors="replace").translate(LOWER))).items():
                if len(word) < shortest:
                    continue
                if damage_every and (checksum := zlib.crc32(word.encode(), prefix)) % damage_every == 0:
                    at = checksum % len(word)
                    word = word[:at] + word[at + 1 :]
                    if len(word) < shortest:
                        continue
                total[word] += n
            if len(total) >= COUNTED_AT_ONCE:
                yield counted()
        yield counted()

    return texts(docs).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _piece(word: Column, shorter: Column, first: Column, last: Column) -> Column:
    """What a word shares with those one edit away whose first difference lies from ``first`` to before ``last``.

    ``shorter`` is the length of the shorter word of the pair: the words agree
    up to the difference and in ``shorter - 1`` letters altogether.
    """
    tail = F.greatest(shorter - last, F.lit(0))
    return F.struct(
        first.alias("first"),
        last.alias("last"),
        shorter.alias("shorter"),
        F.concat(F.substring(word, F.lit(1), first), F.lit(" "), F.substring(word, F.length(word) - tail + 1, tail)).alias("piece"),
    )


def _pieces(word: Column, shorter: Column) -> Column:
    """Three pieces, for a first difference early, in the middle or late in the word, so that each pair meets once."""
    early, late = F.floor((shorter - 1) / 3).cast("int"), F.floor(2 * (shorter - 1) / 3).cast("int")
    bounds = [F.lit(0), early, late, shorter + 1]
    return F.array(*[_piece(word, shorter, first, last) for first, last in zip(bounds, bounds[1:])])


def _split_large_groups(dealt: DataFrame, most: int) -> DataFrame:
    """Deal groups of over ``most`` words out again, by the exact position of the first difference.

    The words of such a finer group agree in all letters but one, so it is
    never larger than twice the alphabet.
    """
    key = ["first", "last", "shorter", "piece"]
    large = dealt.groupBy(*key).count().where(F.col("count") > most).select(*key, F.lit(True).alias("large"))
    marked = dealt.join(large, key, "left")
    at = F.transform(F.expr("sequence(first, last - 1)"), lambda i: _piece(F.col("word"), F.col("shorter"), i, i + 1))
    finer = marked.where("large").select("word", "n", F.explode(at).alias("piece")).select("word", "n", "piece.*")
    return marked.where("large IS NULL").select(*dealt.columns).unionByName(finer)


class PositionIndex:
    """For every position and letter, the set of words with that letter there, as the bits of an integer."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.length: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.length[len(word)] |= 1 << i
            for position, letter in enumerate(word):
                self.at[position, letter] |= 1 << i
        self.all = (1 << len(words)) - 1

    def one_edit(self, word: str, first: int, last: int) -> tuple[int, int, int]:
        """Sets of words that differ by one replaced, one more or one less letter.

        The first difference lies at a position from ``first`` to before
        ``last``.  Sets with an error are opened from the words that agreed up
        to here and do not agree now; one more or less letter shifts the
        positions compared from then on.
        """
        at, get, size = self.at, self.at.get, len(word)
        same, replaced, longer, less = self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here = get((i, letter), 0)
            opened = same & ~here if first <= i < last else 0
            replaced = replaced & here | opened
            longer = (longer | opened) & get((i + 1, letter), 0)
            less = less & get((i - 1, letter), 0) | opened
            same &= here
            if not same | replaced | longer | less:
                return 0, 0, 0
        if first <= size < last:
            longer |= same
        length = self.length.get
        return replaced & length(size, 0), longer & length(size + 1, 0), less & length(size - 1, 0)


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _search(words: list[str], counts: list[int], first: int, last: int, shorter: int) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, count of the most frequent one, that word) for each word of a group with any."""
    for start in range(0, len(words), INDEX_WORDS):
        index = PositionIndex(words[start : start + INDEX_WORDS])
        for word in words:
            replaced, longer, less = index.one_edit(word, first, last)
            near = [start + i for i in _members(replaced | longer if len(word) == shorter else less)]
            if near:
                best = min(near, key=lambda i: (-counts[i], words[i]))
                yield word, len(near), counts[best], words[best]


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, form_n, form) of every word with others one edit away: their number and the most frequent.

    ``vocabulary`` has distinct words of at least ``SHORTEST`` letters with
    their counts n; ties go to the first in code-point order.  No pair of
    words leaves the task that finds it.
    """
    size = F.length("word")
    as_shorter, as_longer = _pieces(F.col("word"), size), _pieces(F.col("word"), size - 1)
    pieces = F.when(size > SHORTEST, F.concat(as_shorter, as_longer)).otherwise(as_shorter)
    dealt = vocabulary.select("word", "n", F.explode(pieces).alias("piece")).select("word", "n", "piece.*")
    dealt = _split_large_groups(dealt, group_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            group, words, counts = None, [], []
            for word, n, *key in (row for batch in batches for row in rows([batch], "word", "n", "first", "last", "shorter", "piece")):
                if key != group:
                    if len(words) > 1:
                        yield from _search(words, counts, *group[:3])
                    group, words, counts = key, [], []
                words.append(word)
                counts.append(n)
            if len(words) > 1:
                yield from _search(words, counts, *group[:3])

        block = []
        for row in found():
            block.append(row)
            if len(block) == 50_000:
                yield _near_batch(block)
                block = []
        yield _near_batch(block)

    partly = (
        dealt.repartition("first", "last", "shorter", "piece")
        .sortWithinPartitions("first", "last", "shorter", "piece")
        .mapInArrow(run, "word string, n_near long, form_n long, form string")
    )
    rank = F.struct((-F.col("form_n")).alias("order"), F.col("form"))
    return partly.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(rank).alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), F.col("best.form").alias("form")
    )


def _near_batch(found: list[tuple]) -> pa.RecordBatch:
    words, near, counts, forms = zip(*found) if found else ((), (), (), ())
    return pa.record_batch(
        {
            "word": pa.array(words, pa.string()),
            "n_near": pa.array(near, pa.int64()),
            "form_n": pa.array(counts, pa.int64()),
            "form": pa.array(forms, pa.string()),
        }
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each pass doubles the steps taken.  A form is at least ``TIMES`` as
    frequent as its word, so chains have under 20 steps and few passes do.
    """
    spark = forms.sparkSession
    roots = write_version(forms.select("word", F.col("form").alias("root")), run_folder(spark, "word_roots"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left")
        moved = write_version(
            moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            run_folder(spark, "word_roots"),
        )
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word.

    ``form`` is the most frequent word one inserted, deleted or replaced letter
    away, if at least ``TIMES`` as frequent, else NULL; ``root`` is the last
    word reached by following forms.  An empty vocabulary gives an empty result.
    """
    spark = vocabulary.sparkSession
    stored = write_version(vocabulary.select("word", "n"), run_folder(spark, "vocabulary"))
    found = stored.join(near_words(stored), "word", "left")
    frequent = F.col("form_n") >= TIMES * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    found = write_version(found, run_folder(spark, "word_forms"))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all stored documents that occur twice or more, some damaged on purpose."""
    return spelling_variants(count_runs(read_documents(spark, root), damage_every=31).where("n >= 2"))
