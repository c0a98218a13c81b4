"""The document operators against plain Python versions that compare everything with everything."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from fencewatch.llm import lines, mixing, simhash, tokens
from fencewatch.llm.text import word_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_fingerprint(text):
    words = WORD.findall(lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints.items():
            for j, y in prints.items():
                if (x ^ y).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_simhash_groups(odd_docs, odd_texts):
    prints = {i: plain_fingerprint(t) for i, t in odd_texts.items()}
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 2)


def test_simhash_links_every_pair_within_the_distance(spark, monkeypatch):
    import random

    rng = random.Random(3)
    prints = {}
    for _ in range(12):
        start = rng.getrandbits(64)
        for _ in range(6):
            prints[len(prints) * 5] = start
            start ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) if rng.random() < 0.7 else rng.getrandbits(5)
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()]
    monkeypatch.setattr(
        simhash, "fingerprints", lambda docs, n: spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    got = simhash.near_duplicates(spark.range(1)).collect()
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 2)


def plain_lines(texts):
    def key(line):
        key = lower(line.strip(" \t\n\x0b\x0c\r"))
        return key if len(key) >= 10 else None

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if key(x) is None or min(holders[key(x)]) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_repeated_lines_go(odd_docs, odd_texts, batches):
    got = lines.drop_repeated_lines(odd_docs, batches=batches).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain_lines(odd_texts)


def plain_targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in order if s not in capped)
        share = {s: 3 * sizes[s] if s in capped else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in capped and share[s] > 3 * sizes[s]}
        if not above:
            return share
        capped |= above


def test_mix_meets_its_targets(odd_docs, odd_texts):
    got = mixing.mix_sources(odd_docs).collect()
    source = {r.doc_id: r.source for r in odd_docs.select("doc_id", "source").collect()}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in got:
        assert r["size"] == len(WORD.findall(odd_texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 3
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r.copies
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
    assert len(got) == len(odd_texts)
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
    for name in sizes:
        assert abs(taken[name] - targets[name]) <= largest[name]
    again = mixing.mix_sources(odd_docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_capped_sources_share_their_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 0, "e": 300, None: 7}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_tokens_round_trip(spark, odd_docs, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokens.write_tokens(odd_docs, str(tmp_path / "ids"), path)
    stored = tokens.read_tokens(spark, str(tmp_path / "ids"))
    sums = {r.doc_id: r.ids_crc32 for r in tokens.token_checksums(stored).collect()}
    start = 0
    for row in sorted(stored.collect()):
        ids = [*tokenizer.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert len(sums) == len(odd_texts)


def test_words_encode_as_in_their_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = """It's we'll. 'tis o'clock's <|endoftext|> <|x a<|endoftext|>b ab12,3 e\u0301t\u00e9, \u00c9T\u00c9! \u2014, x\u2014,y
    \u039f\u0394\u039f\u03a3 \u03a3\u03a3. \u0130stanbul \u1e9e\u00df a_b __ c\u0327\u0301 \ufb01n \u00bd\u00b2 \u4e2d\u6587\u3002\u00a0nbsp\u00a0, 'S 'Re n\u02bct \U0001f600x \u0e01\u0e33 \u00aa\u00ba \x1cq\x85r"""
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokens.np.frombuffer(tokens.TextEncoder(path).encode(text.encode()), "<u4").tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_encode_as_a_whole(name):
    """Made-up texts of characters that combine, decompose, change length in lower case or are special."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder, rng = Tokenizer.from_file(path), tokens.TextEncoder(path, max_words=500), random.Random(1)
    pieces = [*"aAjJRsSzé É'.,12_-ÿŸıİſŉĳ ǅ", " ", "\n", "\x1c", "\x85", "\u00a0", "\u0300", "\u030c", "\u0327", "\u0345", "\u1e9e"]
    pieces += ["\u091c", "\u095c", "\u0921\u093c", "\u1100", "\u1161", "\u11a8", "\uac00", "\u03a3", "\u03c2", "\u212a", "\u2126", "\u3002"]
    pieces += ["<|endoftext|>", "<|EndOfText|>", "'s", "'LL", "word", "\U0001f600", "\U00011935\U00011930", "½", "\x00"]
    texts = ["\u091c\u095c,", "\u091c\u095c.", "J\u030cR"] + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(8000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0x20, 0x3000), rng.randrange(0x20, 0xD800)])) for _ in range(12)) for _ in range(8000)]
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected, ascii(text)


def test_word_memory_may_be_small():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_words=3)
    text = b"a few words, a few more words and the same words again"
    assert encoder.encode(text) == encoder.encode(text[:12]) + encoder.encode(text[12:])


def test_word_blocks_cut_between_words():
    raw = b"  ab cd\tefg\nh  "
    for size in range(1, 20):
        assert [word for block in word_blocks(raw, size) for word in block] == raw.split()


def test_empty_tables(no_docs, tmp_path):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert lines.drop_repeated_lines(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert tokens.encode_documents(no_docs).count() == 0


def test_digest_is_of_the_kept_text(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in lines.line_dedup(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(kept.encode()).hexdigest() for i, (_, _, kept) in plain_lines(odd_texts).items()}
