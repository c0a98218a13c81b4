"""File readers: landed JSON responses and GeoJSON uploads (made-up files)."""

import json
import os
import tempfile

import pytest

from fencewatch.sources.boundaries import read_geojson_files, read_zone_features
from fencewatch.sources.feed import read_landed_json


def test_landed_json_positions_and_absent_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "poll_id=7"))
    # A made-up response: sparse objects, one with an extra field.
    objects = [{"incident_id": "1", "latitude": "33.5"}, {"incident_id": "2", "zip": "01234", "extra": "x"},
               {"incident_id": "3"}]
    with open(os.path.join(folder, "poll_id=7", "poll-7.json"), "w") as fh:
        json.dump(objects, fh)
    rows = sorted(read_landed_json(spark, folder).collect(), key=lambda r: r.row_no)
    assert [(r.poll_id, r.row_no, r.incident_id) for r in rows] == [(7, 0, "1"), (7, 1, "2"), (7, 2, "3")]
    assert rows[0].latitude == "33.5" and rows[1].latitude is None and rows[1].zip == "01234"
    assert rows[1].extra_fields == {"extra": "x"} and rows[0].extra_fields == {}


def test_landed_json_malformed_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "poll_id=8"))
    with open(os.path.join(folder, "poll_id=8", "poll-8.json"), "w") as fh:
        fh.write('[{"incident_id": "1"}, {"incident_id": ')  # deliberately cut off for the test
    with pytest.raises(Exception):
        read_landed_json(spark, folder).collect()


def test_geojson_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up upload with one polygon and one outline.
    body = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "A", "ward": "3"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {},
         "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 1], [0, 0]]}},
    ]}
    with open(os.path.join(folder, "parks.geojson"), "w") as fh:
        json.dump(body, fh, indent=2)
    feats = sorted(read_zone_features(read_geojson_files(spark, folder)).collect(), key=lambda r: r.feature_no)
    assert [(f.file_name, f.feature_no, f.geom_type, f.name) for f in feats] == [
        ("parks.geojson", 0, "Polygon", "A"), ("parks.geojson", 1, "LineString", None)]
    assert feats[0].properties == {"name": "A", "ward": "3"} and feats[1].properties == {}
