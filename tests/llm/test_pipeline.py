"""Each stage of the corpus pipeline on small made-up documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ei", "ung", "en"]}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 79 are clean.  80 to 84 copy document 0, 90 and 91 have no language, 95 quotes a benchmark item."""
    rng = random.Random(3)

    def text(lang, words=60):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words))

    texts = {i: (text(lang := ("aa", "bb")[i % 2]), lang) for i in range(80)}
    item = text("aa", 12)
    texts |= {i: texts[0] for i in range(80, 85)} | {90: ("12 !?", None), 91: (None, None)}
    texts[95] = (f"{text('aa', 20)} {item} {text('aa', 20)}", "aa")
    rows = [(i, t, lang, ("web", "books", None)[i % 3], None) for i, (t, lang) in texts.items()]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {i: t for i, (t, _) in texts.items()}, item


def stage(name, spark, docs, root):
    found = dict(pipeline.STAGES)[name](spark, docs, root)
    return found, {r.doc_id: r for r in found.collect()}


def test_stages_in_turn(spark, corpus):
    root, texts, item = corpus
    docs = pipeline.read_documents(spark, root)
    named, rows = stage("language", spark, docs, root)
    assert named.columns == docs.columns and set(rows) == set(texts) - {90, 91}
    single, rows = stage("near_duplicates", spark, named, root)
    assert single.columns == docs.columns and set(rows) == {*range(80), 95}
    clean, rows = stage("benchmarks", spark, single, root)
    assert clean.columns == docs.columns and set(rows) == {*range(80), 95}
    assert item not in rows[95].text and all(rows[i].text == texts[i] for i in range(80))
    mixed, rows = stage("mix", spark, clean, root)
    assert mixed.columns == docs.columns and rows and all(r.text == texts[i] for i, r in rows.items() if i != 95)
    assert {r.source for r in rows.values()} == {"web", "books", None}
    _, written = stage("tokens", spark, mixed, root)
    assert set(written) == set(rows)


def test_whole_pipeline_and_empty_tables(spark, corpus, tmp_path):
    root, texts, _ = corpus
    assert set(r.doc_id for r in pipeline.run(spark, root).collect()) <= set(texts)
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_tasks_receive_few_texts_at_once(spark, tmp_path, monkeypatch):
    @F.arrow_udf("long")
    def together(text):
        return pa.array([len(text)] * len(text), pa.int64())

    spark.range(1200).selectExpr("id AS doc_id", "'a b' AS text").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(pipeline, "STAGES", [("near_duplicates", lambda spark, docs, root: docs.select(together("text").alias("n")))])
    found = [r.n for r in pipeline.run(spark, str(tmp_path)).collect()]
    assert len(found) == 1200 and max(found) <= 500
