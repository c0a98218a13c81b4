import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from fencewatch.llm import repeats


def plain_repeats(texts, length):
    raws = {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(raw[s : s + length] for raw in raws.values() for s in range(len(raw) - length + 1))
    out = {}
    for i, raw in raws.items():
        gone = [False] * len(raw)
        for s in range(len(raw) - length + 1):
            if counts[raw[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    return out


def made_up_texts():
    rng = random.Random(11)
    letters = "abcdeé "
    passages = ["".join(rng.choices(letters, k=rng.randint(30, 300))) for _ in range(12)]
    texts = {}
    for i in range(80):
        parts = ["".join(rng.choices(letters, k=rng.randint(0, 150)))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.randint(0, 20)
            parts += [passage[start : start + rng.randint(10, 300)], "".join(rng.choices(letters, k=rng.randint(0, 60)))]
        texts[i] = "".join(parts)
    return texts | {80: None, 81: "", 82: "x" * 39, 83: "y" * 500, 84: "ab" * 300, 85: texts[0], 86: texts[0] + "!", 87: "z" * 41}


@pytest.mark.parametrize("chunk_bytes", [repeats.CHUNK_BYTES, 3000])
def test_exactly_the_repeated_strings_go(spark, chunk_bytes):
    texts = made_up_texts()
    long = "".join(random.Random(12).choices("abcdefgh", k=repeats.BLOCK - 100))
    texts |= {90: long + texts[0] + texts[1] + long[:5000], 91: texts[1] + long[-70:] + texts[0]}
    docs = spark.createDataFrame([(i, t, "c") for i, t in texts.items()], "doc_id long, text string, chunk string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, 40, chunk_bytes).collect()}
    assert got == plain_repeats(texts, 40)


def test_a_line_between_many_neighbours_is_not_sorted_in_one_task(spark):
    rng = random.Random(13)
    new = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, ends = new(30), [new(25) for _ in range(20)]
    texts = made_up_texts() | {i: new(50) + line + (rng.choice(ends) if i % 3 else new(25)) + new(40) for i in range(100, 300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, 40, 3000, 5).collect()}
    assert got == plain_repeats(texts, 40)

    raw = "".join(texts[i] for i in range(100, 300)).encode()
    row = {"chunk": 0, "text": raw, "sizes": np.array([len(texts[i]) for i in range(100, 300)]).tobytes()}
    asked = pa.Table.from_batches(repeats._ask(40, 1)(iter([pa.RecordBatch.from_pylist([row])])))
    sent = repeats._send(40, 1)(pa.Table.from_pylist([row]), repeats._judge(5)(asked))
    sorted_here = Counter(x for shard, raw in zip(*(sent[c].to_pylist() for c in ("shard", "digits"))) if shard >= 0 for x in repeats.unpack_sorted(raw))
    assert max(sorted_here.values()) <= 5


def test_odd_documents(odd_docs, odd_texts):
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(odd_docs).collect()}
    assert got == plain_repeats(odd_texts, repeats.LENGTH)


def test_radix_sort_finds_equal_starts():
    text = np.frombuffer(b"abcdefgh-abcdefgx-abcdefgh", np.uint8)
    starts = np.array([0, 1, 9, 18, 10])
    assert repeats.repeated_suffixes(text, starts, np.zeros(5, np.int64), 8).tolist() == [0, 3]
    assert repeats.repeated_suffixes(text, starts, np.arange(5), 8).tolist() == []


def test_empty_table(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0


def test_entries_are_spread_over_the_shards():
    text = np.random.default_rng(14).integers(97, 123, 200_000).astype(np.uint8)
    digits = repeats.Stretches(text, np.array([len(text)]), repeats.LENGTH).digit
    sizes = np.bincount(repeats.shard_of(digits, 16), minlength=16)
    assert sizes.max() < 2 * sizes.mean()


def test_shards_do_not_grow_with_the_text(spark, monkeypatch):
    texts, shards, ask = made_up_texts(), [], repeats._ask
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeats, "_ask", lambda length, n: shards.append(n) or ask(length, n))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, 40, 3000).collect()}
    assert got == plain_repeats(texts, 40)
    assert shards[0] * 1000 >= sum(len((text or "").encode()) for text in texts.values())
