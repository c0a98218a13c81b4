"""Load, merge and message rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators import alerts, merge
from fencewatch.operators import zones as Z
from fencewatch.schemas import INCIDENT_SCHEMA


def test_time_parsing(spark):
    texts = [
        ("2024-03-01T08:30:00.000", dt.datetime(2024, 3, 1, 8, 30)),
        ("2024-03-01 08:30:00.12", dt.datetime(2024, 3, 1, 8, 30, 0, 120000)),
        ("2024-03-01T08:30:00.123456", dt.datetime(2024, 3, 1, 8, 30, 0, 123456)),
        ("2024-03-01T08:30:00", dt.datetime(2024, 3, 1, 8, 30)),
        ("2024-02-30T08:30:00", None),
        ("2024-03-01T24:00:00", None),
        ("2024-03-01T08:30:00.1234567", None),
        ("03/01/2024", None),
        ("bad", None),
        ("2024-03-01T08:30:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(P.parse_time(F.col("t"))).collect()]
    assert got == [w for _, w in texts]


def test_key_and_number_parsing(spark):
    keys = [("1000001963", 1000001963), (" 42 ", 42), ("+7", 7), ("-3", -3), ("9223372036854775808", None),
            ("12a", None), ("", None), ("4.0", None)]
    df = spark.createDataFrame([(k,) for k, _ in keys], "k string")
    assert [r[0] for r in df.select(P.parse_key(F.col("k"))).collect()] == [w for _, w in keys]
    coords = [("41.6800", Decimal("41.68")), ("-93.106844769", Decimal("-93.106844769")), ("0", Decimal(0)),
              ("N/A", None), ("1234.5", None), ("1.1234567890123456", None), ("41.", None)]
    df = spark.createDataFrame([(c,) for c, _ in coords], "c string")
    got = [r[0] for r in df.select(P.parse_coordinate(F.col("c"))).collect()]
    assert got == [w for _, w in coords]


def state_rows(spark, rows):
    base = {c: None for c in INCIDENT_SCHEMA.fieldNames()}
    return spark.createDataFrame([{**base, **r} for r in rows], INCIDENT_SCHEMA)


def test_upsert_last_load_wins(spark):
    # Made-up stored rows and batch for the test.
    old = dt.datetime(2024, 1, 1)
    target = state_rows(spark, [
        {"incident_id": 1, "incident_description": "A", "updated_at": dt.datetime(2024, 2, 1), "loaded_at": old},
        {"incident_id": 2, "incident_description": "B", "loaded_at": old},
    ])
    batch = state_rows(spark, [
        {"incident_id": 1, "incident_description": None, "updated_at": dt.datetime(2024, 1, 15)},
        {"incident_id": 3, "incident_description": "C"},
    ]).drop("loaded_at")
    now = dt.datetime(2024, 3, 1, 12)
    out = {r.incident_id: r for r in merge.upsert(target, batch, now).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].incident_description is None and out[1].updated_at == dt.datetime(2024, 1, 15)
    assert out[1].loaded_at == now and out[3].loaded_at == now
    assert out[2].incident_description == "B" and out[2].loaded_at == old
    twice = merge.upsert(merge.upsert(target, batch, now), batch, now)
    assert sorted(twice.collect()) == sorted(merge.upsert(target, batch, now).collect())


def test_small_batch_leaves_stored_rows_unshuffled(spark, tmp_path):
    for name in ("stored", "batch"):
        state_rows(spark, [{"incident_id": 1}, {"incident_id": 2}]).write.parquet(str(tmp_path / name))
    merged = merge.upsert(spark.read.parquet(str(tmp_path / "stored")), spark.read.parquet(str(tmp_path / "batch")))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_bad_batch_is_rejected(spark):
    dup = state_rows(spark, [{"incident_id": 1}, {"incident_id": 1}])
    with pytest.raises(ValueError):
        merge.check_keys(dup)
    with pytest.raises(ValueError):
        merge.check_keys(state_rows(spark, [{"incident_id": None}]))


def test_message_text(spark):
    # Made-up incidents for the test, including a long description with an emoji.
    df = spark.createDataFrame(
        [
            (42, "C-0000042", dt.datetime(2024, 1, 10, 8, 30), None, "7 MAIN ST", "https://s.example/4-2"),
            (43, None, dt.datetime(2024, 1, 10, 8, 30, 0, 120000), "x" * 400 + "\U0001F6A8", "1 A ST", "L"),
            (44, "C", None, "D", None, "L"),
        ],
        "incident_id bigint, case_number string, incident_datetime timestamp_ntz, "
        "incident_description string, address_1 string, link string",
    )
    out = df.select("incident_id", alerts.message(df).alias("m")).withColumn("n", F.length("m")).collect()
    first = out[0].m
    assert first == (
        "Incident ID: 42\nCase Number: C-0000042\nIncident Datetime: 2024-01-10 08:30:00\n"
        "Incident Description: None\nIncident Location: 7 MAIN ST\n\nhttps://s.example/4-2"
    )
    assert out[0].n == 156
    assert "Incident Datetime: 2024-01-10 08:30:00.120000\n" in out[1].m
    assert "Case Number: None\n" in out[1].m and out[1].n == len(out[1].m)
    assert "Incident Datetime: None\n" in out[2].m and "Incident Location: None\n" in out[2].m


def test_best_short_link(spark):
    links = spark.createDataFrame(
        [
            ("u1", None, dt.datetime(2024, 1, 3)),
            ("u1", "s-b", dt.datetime(2024, 1, 2)),
            ("u1", "s-a", dt.datetime(2024, 1, 2)),
            ("u1", "s-old", dt.datetime(2024, 1, 1)),
            ("u2", None, dt.datetime(2024, 1, 1)),
        ],
        "long_url string, short_url string, fetched_at timestamp_ntz",
    )
    best = {r.long_url: r.short_url for r in alerts.best_links(links).collect()}
    assert best == {"u1": "s-a"}


def boundary(spark, rows):
    return spark.createDataFrame(rows, "file_name string, uploaded_at timestamp_ntz, body string")


def feature(name, coords, kind="Polygon"):
    props = "{}" if name is None else '{"name": "%s"}' % name
    return '{"type": "Feature", "properties": %s, "geometry": {"type": "%s", "coordinates": %s}}' % (props, kind, coords)


SQUARE = "[[[0,0],[2,0],[2,2],[0,2],[0,0]]]"
BIG = "[[[0,0],[4,0],[4,4],[0,4],[0,0]]]"


def test_zone_versions_and_names(spark):
    # Made-up boundary uploads: a redrawn "Park", an outline and an unnamed file.
    files = boundary(spark, [
        ("a.geojson", dt.datetime(2023, 1, 1), '{"type": "FeatureCollection", "features": [%s, %s]}' % (
            feature("Park", SQUARE), feature("Line", "[[0,0],[1,1],[0,0]]", "LineString"))),
        ("b.geojson", dt.datetime(2023, 6, 1), '{"type":"FeatureCollection","features":[%s]}' % feature("Park", BIG)),
        ("lonely.geojson", dt.datetime(2023, 2, 1), '{"type": "FeatureCollection", "features": [%s]}' % feature(None, SQUARE)),
    ])
    zones = {r.zone_name: r for r in Z.load_zones(files).collect()}
    assert set(zones) == {"Park", "lonely"}
    assert zones["Park"].file_name == "b.geojson" and zones["Park"].xmax == 4.0
    wkt = {r.feature_no: r.wkt for r in Z.zones_as_wkt(Z.zones_from_geojson(Z.read_zone_features(files))).where("file_name = 'a.geojson'").collect()}
    assert wkt == {0: "POLYGON((0 0,2 0,2 2,0 2,0 0))", 1: "LINESTRING(0 0,1 1,0 0)"}


def test_bad_geometry_fails(spark):
    files = boundary(spark, [("p.geojson", dt.datetime(2023, 1, 1),
                              '{"type": "FeatureCollection", "features": [%s]}' % feature("P", "[0,0]", "Point"))])
    with pytest.raises(Exception):
        Z.load_zones(files).collect()
    files = boundary(spark, [("o.geojson", dt.datetime(2023, 1, 1),
                              '{"type": "FeatureCollection", "features": [%s]}' % feature("O", "[[[0,0],[2,0],[2,2]]]"))])
    with pytest.raises(Exception):
        Z.load_zones(files).collect()
    files = boundary(spark, [("n.geojson", dt.datetime(2023, 1, 1), '{"type": "Feature"}')])
    with pytest.raises(Exception):
        Z.read_zone_features(files).collect()


def test_wkt_number_text():
    from fencewatch.functions.textforms import number_text, description_form

    assert number_text(-85.0) == "-85"
    assert number_text(1e-05) == "0.00001"
    assert number_text(-93.29632717967331) == "-93.29632717967331"
    assert description_form("  straße   theft ") == "STRASSE THEFT"
    assert description_form("   ") is None


def test_init_tables_creates_empty_typed_tables(spark):
    import tempfile

    from fencewatch.sources.tables import init_tables

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = init_tables(spark, folder)
    incidents = spark.read.parquet(paths["incidents"])
    assert incidents.count() == 0 and incidents.schema == INCIDENT_SCHEMA
    assert spark.read.parquet(paths["staging"]).schema["incident_datetime"].dataType.simpleString() == "string"
    init_tables(spark, folder)
    assert spark.read.parquet(paths["sent_ledger"]).count() == 0
