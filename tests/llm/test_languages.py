import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fencewatch.llm import langid

# Made-up languages: each builds words from its own syllables, with some in common.
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "en"], "bb": ["sch", "ei", "ung", "re", "en"], "cc": ["oux", "é", "mi", "la"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)

    def text(lang):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))

    rows = [(i, text(lang := rng.choice(list(SYLLABLES))), lang) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark, labelled):
    found = langid.language(spark, langid.train(labelled), F.col("text"))
    held_out = labelled.where(langid.fold_of(F.col("doc_id")) == 0).select("lang", found.alias("found")).collect()
    assert len(held_out) > 80
    assert sum(r.found["lang"] == r["lang"] for r in held_out) / len(held_out) > 0.98
    assert all(0 <= r.found["score"] <= 1 for r in held_out)


def test_texts_without_letters_are_unknown(spark, labelled):
    texts = [None, "", " ", "12 !? ²", "_", "x", "katomi 1"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = langid.language(spark, langid.train(labelled), F.col("text"))
    got = [r.found["lang"] for r in frame.coalesce(1).select(found.alias("found")).collect()]
    assert got[:5] == ["und"] * 5
    assert got[5] in SYLLABLES and got[6] == "aa"


def test_labels_of_the_held_out_fold_are_not_used(spark, labelled):
    wrong = labelled.withColumn("lang", F.when(langid.fold_of(F.col("doc_id")) == 0, "zz").otherwise(F.col("lang")))
    assert langid.train(wrong).langs == list(SYLLABLES)


def test_unseen_words_back_off(labelled):
    scorer = langid.Scorer(langid.train(labelled), memory=60_000)
    assert "ungungungeiei" not in scorer.model.words
    assert scorer("ungungungeiei")[0] == "bb"
    assert scorer("αβγ")[1] < 0.5


def test_small_memory_changes_nothing(labelled):
    model = langid.train(labelled)
    text = " ".join(f"ka{'to' * i}mi" for i in range(40))
    small = langid.Scorer(model, memory=45)
    assert [small(text) for _ in range(3)] == [langid.Scorer(model)(text)] * 3


def plain_scores(rows):
    """Probability of each language for every text, from word and n-gram counts in plain dictionaries."""
    taught = [(text, lang) for i, text, lang in rows if zlib.crc32(str(i).encode()) % 5]
    words, grams = {lang: Counter() for lang in SYLLABLES}, {lang: Counter() for lang in SYLLABLES}
    for text, lang in taught:
        words[lang].update(text.split())
    for lang, own in words.items():
        for word in own:
            padded = f"<{word}>"
            grams[lang].update(padded[i:j] for i in range(len(padded)) for j in range(i + 1, min(i + 5, len(padded)) + 1))

    def logs(counts):
        entries = set().union(*counts.values())
        sums = {lang: sum(own.values()) + 0.5 * len(entries) for lang, own in counts.items()}
        return {e: [math.log((counts[lang][e] + 0.5) / sums[lang]) for lang in SYLLABLES] for e in entries}

    word_logs, gram_logs = logs(words), logs(grams)
    out = {}
    for i, text, _ in rows:
        total = [0.0] * len(SYLLABLES)
        for word in text.split():
            parts, padded, at = [word_logs[word]] if word in word_logs else [], f"<{word}>", 0
            while word not in word_logs and at < len(padded):
                size = next((n for n in range(5, 0, -1) if at + n <= len(padded) and padded[at : at + n] in gram_logs), 0)
                parts += [gram_logs[padded[at : at + size]]] if padded[at : at + size] not in "<>" else []
                at += size or 1
            total = [t + sum(p[k] for p in parts) for k, t in enumerate(total)]
        chances = [math.exp(t - max(total)) for t in total]
        out[i] = (list(SYLLABLES)[chances.index(max(chances))], max(chances) / sum(chances))
    return out


def test_equals_plain_counting(labelled):
    rows = [tuple(r) for r in labelled.collect()]
    expected, scorer = plain_scores(rows), langid.Scorer(langid.train(labelled))
    for i, text, _ in rows:
        lang, score, known = scorer(text)
        assert known and (lang, pytest.approx(score)) == expected[i]


@pytest.mark.parametrize("langs", [["aa"], ["aa", "bb"]])
def test_texts_without_evidence_go(spark, labelled, langs):
    """With one or two languages, chance alone gives a text in another script a high score."""
    taught = labelled.where(F.col("lang").isin(langs))
    strange = spark.createDataFrame([(-1, "αβγ δε", None), (-2, "12", None), (-3, None, None)], labelled.schema)
    kept = {r.doc_id for r in langid.keep_identified(taught.unionByName(strange)).collect()}
    assert kept == {r.doc_id for r in taught.collect()}


def test_rare_languages_keep_their_words(labelled):
    few = labelled.where("lang != 'bb' OR doc_id % 20 = 1")
    model = langid.train(few, max_words=90, max_ngrams=90)
    best = model.word_logs.argmax(axis=1)
    assert min((best == i).sum() for i in range(3)) >= 15


def test_odd_tables(spark, odd_docs, no_docs):
    kept = langid.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns
    assert 0 < kept.count() < odd_docs.count()
    assert langid.keep_identified(no_docs).count() == 0
