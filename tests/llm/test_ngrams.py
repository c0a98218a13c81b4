import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from fencewatch.llm import ngrams, packing


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def counts(texts):
    words, pairs = Counter(), Counter()
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            own = tokens(text)
            words.update(own)
            pairs.update(zip([None, *own], own))
    return words, pairs


@pytest.mark.parametrize("chunk_bytes", [ngrams.CHUNK_BYTES, 2000])
def test_scores_equal_plain_counts(odd_docs, odd_texts, monkeypatch, chunk_bytes):
    learned = []
    learn = ngrams.mixture_weights
    monkeypatch.setattr(ngrams, "mixture_weights", lambda *a: learned.append(learn(*a)) or learned[-1])
    got = {r.doc_id: r for r in ngrams.score_texts(odd_docs, chunk_bytes=chunk_bytes).collect()}
    words, pairs = counts(odd_texts)
    n, v, weights = words.total(), len(words), learned[0]
    assert got.keys() == odd_texts.keys()
    for i, text in odd_texts.items():
        own = tokens(text)
        base = sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        score = 0
        for before, word in zip([None, *own], own):
            mix = weights[words[before].bit_length()]
            pair = pairs[before, word] / words[before] if words[before] else 0
            score += math.log10(mix[0] * pair + mix[1] * words[word] / n + mix[2] / (v + 1))
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in words for w in own), n)
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 1)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)


def test_weights_follow_what_predicts_held_out_words():
    level = lambda ratio: int(round(math.log2(ratio) * ngrams.STEPS_PER_OCTAVE)) + 500
    good_pairs = 3_000_000 + level(64) * 1000 + level(2)
    good_words = 5_000_000 + 0 * 1000 + level(16)
    weights = ngrams.mixture_weights(np.array([good_pairs, good_words]), np.array([100, 100]))
    assert weights.sum(axis=1) == pytest.approx(1)
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1 and weights[0, 0] == 0 and (weights[:, 1:] > 0).all()


def test_interpolation_beats_single_words(spark):
    import random

    rng = random.Random(9)
    follows = {w: rng.sample(range(50), 3) for w in range(50)}
    texts = {}
    for i in range(200):
        walk = [rng.randrange(50)]
        for _ in range(40):
            walk.append(rng.choice(follows[walk[-1]]))
        texts[i] = " ".join(map(str, walk))
    got = ngrams.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    held_out = got.where("held_out").toPandas()
    assert held_out.score.sum() > 0.4 * held_out.base_score.sum()


def test_empty_table(no_docs):
    assert ngrams.score_texts(no_docs).count() == 0


def test_packing_keeps_numbers():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64))
    assert (packing.unpack_sorted(packing.pack_sorted(keys)) == keys).all()
    assert len(packing.unpack(packing.pack(keys[:0]))) == 0
