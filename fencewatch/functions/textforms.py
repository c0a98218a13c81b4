"""Vectorized Python helpers for the two text forms Spark has no built-in for.

- Shortest round-trip decimal text of a double (for well-known text export).
- Unicode NFC normal form of a description, trimmed, with inner white space
  collapsed and full upper case.

This module imports nothing from the rest of the package and is pickled by
value, so executors need no installed copy of the library to run it.
"""

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_text(v: float) -> str:
    """Shortest text that reads back as the same double, plain, no trailing '.0'."""
    text = format(Decimal(repr(float(v))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def shape_wkt(geom_type: str, rings) -> str:
    """'POLYGON((x y,...),(...))' or 'LINESTRING(x y,...)' for one shape."""

    def ring_text(ring):
        return ",".join(f"{number_text(p[0])} {number_text(p[1])}" for p in ring)

    if geom_type == "LineString":
        return f"LINESTRING({ring_text(rings[0])})"
    return "POLYGON(" + ",".join(f"({ring_text(r)})" for r in rings) + ")"


def description_form(text):
    """NFC, trimmed, inner white space runs as one space, full upper case; None if empty."""
    if text is None:
        return None
    form = " ".join(unicodedata.normalize("NFC", text).split()).upper()
    return form or None


@F.pandas_udf(T.StringType())
def wkt_udf(geom_type: pd.Series, rings: pd.Series) -> pd.Series:
    return pd.Series([shape_wkt(t, r) for t, r in zip(geom_type, rings)], dtype=object)


@F.pandas_udf(T.StringType())
def description_form_udf(text: pd.Series) -> pd.Series:
    return pd.Series([description_form(t) for t in text], dtype=object)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
