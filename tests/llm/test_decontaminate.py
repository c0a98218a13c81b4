import random
import re

import numpy as np
from fencewatch.llm import decontaminate
from fencewatch.llm.fmindex import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, window=10):
    out = {}
    for doc_id, text in docs.items():
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for i in range(max(1, len(item) - window + 1) if item else 0):
                part = item[i : i + window]
                for j in range(len(own) - len(part) + 1):
                    if own[j : j + len(part)] == part:
                        hit |= set(range(j, j + len(part)))
                        found.add(str(item_id))
        out[doc_id] = (len(own), hit, sorted(found))
    return out


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    for symbols, size in ((2, 300), (5, 200), (40, 500), (3, 1)):
        text = rng.integers(1, symbols + 1, size)
        lengths = rng.integers(1, 6, 50)
        patterns = rng.integers(1, symbols + 3, (50, 5))
        which, at = FmIndex(text).search(patterns, lengths)
        expected = {
            (p, i)
            for p, n in enumerate(lengths)
            for i in range(size - n + 1)
            if (text[i : i + n] == patterns[p, :n]).all()
        }
        assert len(which) == len(expected) and set(zip(which.tolist(), at.tolist())) == expected


def made_up(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "Ärger", "x1", "tea", "sea", "42", "run"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 30)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "--"), (None, "a passage without any id but with more words than ten"), (5, items[5][1])]
    docs = {}
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary + ["other", "words"], k=rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 2)):
            parts += [(rng.choice(items)[1] or "").upper().replace(" ", ", "), "between"]
        docs[i] = " - ".join(parts)
    docs |= {100: None, 101: "", 102: items[0][1], 103: items[-2][1]}
    return docs, items, spark.createDataFrame(items, "item_id long, text string")


def test_passages_equal_plain_search(spark, monkeypatch):
    docs, items, benchmark = made_up(spark)
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, passages string")
    expected = {i: (n, hit, [x for x in found if x != "None"]) for i, (n, hit, found) in plain_search(docs, items).items()}
    for block_bytes in (decontaminate.BLOCK_BYTES, 500):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        found, name = decontaminate.find_passages(frame, benchmark)
        assert name != "passages"
        got = {
            r.doc_id: (r[name]["n_words"], {i for a, b in r[name]["spans"] for i in range(a, b)}, r[name]["items"])
            for r in found.collect()
        }
        assert got == expected


def test_only_passages_are_removed(spark):
    docs, items, benchmark = made_up(spark)
    frame = spark.createDataFrame([(i, t, -1) for i, t in docs.items()], "doc_id long, text string, n_chars int")
    kept = decontaminate.remove_passages(frame, benchmark)
    assert kept.dtypes == frame.dtypes
    kept = {r.doc_id: r for r in kept.collect()}
    expected = plain_search(docs, items)
    assert len(kept) == len(docs)
    for i, (_, hit, _) in expected.items():
        if hit:
            assert words(kept[i].text) == [w for j, w in enumerate(words(docs[i])) if j not in hit]
            assert kept[i].n_chars == len(kept[i].text)
        else:
            assert (kept[i].text, kept[i].n_chars) == (docs[i], -1)


def test_empty_tables(spark, odd_docs, no_docs):
    _, _, benchmark = made_up(spark)
    assert decontaminate.remove_passages(no_docs, benchmark).count() == 0
    assert decontaminate.remove_passages(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
