"""Reading of feed texts and landed files at their edges; all values are made up for the tests."""

import os
import time

import pytest
from fencewatch.functions import parsing
from fencewatch.operators import reports
from fencewatch.sources.feed import stream_manifests
from pyspark.sql import functions as F


@pytest.mark.parametrize(
    "read,good,bad",
    [
        (parsing.parse_time, "2024-03-01T08:30:00", "2024-03-01T08:30:00\n"),
        (parsing.parse_coordinate, "41.5", "41.5\n"),
        (parsing.parse_key, " 12 ", "\t12"),
        (parsing.parse_key, "12", "12\n"),
    ],
)
def test_only_the_documented_text_is_readable(spark, read, good, bad):
    row = spark.createDataFrame([(good, bad)], "good string, bad string").select(
        read(F.col("good")).isNotNull(), read(F.col("bad")).isNotNull()
    )
    assert tuple(row.first()) == (True, False)


def test_coordinate_classes(spark, monkeypatch):
    values = {
        "missing": (None, "1"), "not_numeric": ("N/A", "1"), "zero": ("0", "0.000"),
        "out_of_range": ("1234.5", "1"), "ok": ("41.1234567890123456", "-72.5"),
    }
    rows = spark.createDataFrame([(k, *v) for k, v in values.items()], "incident_id string, latitude string, longitude string")
    monkeypatch.setattr(reports, "read_feed", lambda polls, rows: rows)
    got = reports.coordinate_quality(None, rows).collect()
    assert {r["class"]: (r["rows"], r["incidents"]) for r in got} == dict.fromkeys(values, (1, 1))


def test_a_response_that_lands_late_is_read_after_a_restart(spark, tmp_path):
    landed = tmp_path / "manifests"
    landed.mkdir()

    def run() -> int:
        stream_manifests(spark, str(landed)).writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        ).trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    (landed / "new.json").write_text('{"poll_id": 2, "files": []}')
    assert run() == 1
    (landed / "late.json").write_text('{"poll_id": 1, "files": []}')
    ten_days_ago = time.time() - 10 * 86400
    os.utime(landed / "late.json", (ten_days_ago, ten_days_ago))
    assert run() == 2
