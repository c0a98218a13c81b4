"""Odd documents made up for the tests: NULLs, empty and long texts, ties, repeated rows, clashing columns."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, component_id string"


def odd_rows() -> list[tuple]:
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ba", "ko", "Ti", "éu", "zz") for b in ("ra", "mi", "SO", "ß", "n,")]
    base = " ".join(rng.choices(words, k=300))
    line = "Shared  footer line of the site"
    made = [
        None,
        "",
        " \t\n ",
        "one",
        "Two words",
        "!!! 123",
        base,
        base,
        base.replace("bara", "changed", 1),
        base[: len(base) // 2] + "\n" + line + "\n" + line.upper() + " ",
        f"{line}\nshort\n{line}\nshort\nunlike any other line {rng.random()}",
        f"short\n\t{line}\x0b\nέξι λέξεις εδώ ΣΑΣ x",
        " ".join(rng.choices(words, k=40_000)),
        "word " * 5000,
    ]
    made += [" ".join(rng.choices(words, k=rng.randint(3, 200))) for _ in range(40)]
    made += [base] * 12
    langs, sources = ["en", "fr", None], ["a", "b", "é", None, "c"]
    rows = [
        (i * 3, text, langs[i % 3], sources[i % 5] if i % 4 else "a", None if text is None else len(text), 1, "x")
        for i, text in enumerate(made)
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def odd_texts():
    return {row[0]: row[1] for row in odd_rows()}
