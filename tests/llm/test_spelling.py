import random
import zlib
from collections import Counter

from fencewatch.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    """Every word compared with every other."""
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        forms[word], out[word] = form, (n, len(near))
    rows = set()
    for word, (n, n_near) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, n, n_near, form, counts[form] if form else None, root))
    return rows


def result(frame) -> set[tuple]:
    return {tuple(r) for r in frame.select("word", "n", "n_near", "form", "form_n", "root").collect()}


def test_equals_comparison_of_all_pairs(spark):
    # Made-up words over few letters, so that most have neighbours and pieces repeat.
    rng = random.Random(2)
    counts = {"".join(rng.choices("aabé", k=rng.randint(7, 11))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(1500)}
    counts |= {"aaaaaaa": 4, "aaaaaaaa": 40, "aaaaaaaaa": 400, "aaaaaaaab": 400, "zebrafish": 2, "ÿ" * 7: 9}
    vocabulary = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    got = result(spelling.spelling_variants(vocabulary.repartition(3)))
    assert got == plain_variants(counts)


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 5)
    rng = random.Random(4)
    words = {"abcd" + "".join(rng.choices("xyzé", k=rng.randint(3, 5))) for _ in range(150)} | {"aaaaaaa", "aaaaaaaa"}
    vocabulary = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    got = {r.word: r.n_near for r in spelling.near_words(vocabulary, group_words=10).collect()}
    assert got == {w: near for w in words if (near := sum(one_edit(w, other) for other in words))}


def test_counts_and_planted_errors(spark, odd_docs, odd_texts, no_docs):
    expected = Counter()
    for doc_id, text in odd_texts.items():
        for word in spelling.LETTERS.findall(text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            checksum = zlib.crc32(f"{doc_id}:{word}".encode())
            if checksum % 3 == 0:
                at = checksum % len(word)
                word = word[:at] + word[at + 1 :]
            if len(word) >= 4:
                expected[word] += 1
    got = spelling.count_runs(odd_docs, damage_every=3, shortest=4).collect()
    assert {r.word: r.n for r in got} == expected
    assert spelling.spelling_variants(spelling.count_runs(no_docs)).count() == 0
