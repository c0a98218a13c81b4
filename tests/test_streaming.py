"""Streaming runs over small landed poll files built by the test."""

import datetime as dt
import json
import os
import tempfile

from fencewatch.schemas import INCIDENT_SCHEMA, LEDGER_SCHEMA
from fencewatch.sources.feed import MANIFEST_SCHEMA, ROW_FILE_SCHEMA, manifest_rows
from fencewatch.streaming import folders, jobs

HEADER = '["incident_id","case_number","incident_datetime","updated_at","created_at","latitude","longitude","address_1"]'


def obj(i, upd, lat="33.5", lon="-84.5", when="2024-03-01T08:00:00.000"):
    """A made-up feed object for the test."""
    return {"incident_id": str(i), "case_number": f"C-{i}", "incident_datetime": when, "updated_at": upd,
            "created_at": "2024-03-01T09:00:00.000", "latitude": lat, "longitude": lon, "address_1": f"{i} MAIN ST"}


def land(folder, poll_id, objects, landed):
    """Each object in a file of its own, written last to first, and the first one twice."""
    os.makedirs(os.path.join(folder, "manifests"), exist_ok=True)
    files = []
    for row_no, found in [*reversed(list(enumerate(objects))), *list(enumerate(objects))[:1]]:
        files.append(os.path.join(folder, f"poll-{poll_id}-{len(files)}.json"))
        with open(files[-1], "w") as fh:
            json.dump({"poll_id": poll_id, "row_no": row_no} | found, fh)
    target = os.path.join(folder, "manifests", f"poll-{poll_id}.json")
    with open(target, "w") as fh:
        json.dump({"poll_id": poll_id, "files": files}, fh)
    os.utime(target, (landed.timestamp(), landed.timestamp()))


def setup(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    t0 = dt.datetime(2024, 3, 5, 6, 0)
    polls = [
        (1, t0, [obj(1, "2024-03-04T10:00:00.000"), obj(2, "2024-03-04T11:00:00.000", lat="40.0")]),
        (2, t0 + dt.timedelta(days=3), [obj(3, "2024-03-07T10:00:00.000"), obj(3, "2024-03-07T10:00:00.000")]),  # repeated key: invalid
        (3, t0 + dt.timedelta(days=6), [obj(2, "2024-03-10T10:00:00.000"), obj(4, "2024-03-10T10:00:00.000"),
                                        obj(1, "2024-03-10T10:00:00.000", lat="33.6")]),
        (4, t0 + dt.timedelta(days=9), []),
    ]
    for pid, landed, objects in polls:
        land(landing, pid, objects, landed)
    meta = spark.createDataFrame(
        [(pid, 1, landed - dt.timedelta(minutes=1), landed, "u", 200, HEADER) for pid, landed, _ in polls]
        + [(5, 1, t0 + dt.timedelta(days=12), t0 + dt.timedelta(days=12), "u", 503, None)],
        "poll_id bigint, feed_id bigint, requested_at timestamp_ntz, landed_at timestamp_ntz, request_url string, "
        "status_code int, fields_header string",
    )
    # One square zone around (-84.5, 33.5); latitude 40 lies outside it.
    zones = spark.createDataFrame(
        [("Square", "f", [[[-85.0, 33.0], [-84.0, 33.0], [-84.0, 34.0], [-85.0, 34.0], [-85.0, 33.0]]], -85.0, -84.0, 33.0, 34.0)],
        "zone_name string, file_name string, rings array<array<array<double>>>, xmin double, xmax double, ymin double, ymax double",
    )
    return folder, os.path.join(landing, "manifests"), meta, zones


def test_alert_stream_restart_and_rules(spark):
    folder, landing, polls, zones = setup(spark)
    state = spark.createDataFrame([], INCIDENT_SCHEMA)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    links = spark.createDataFrame([], "long_url string, short_url string, fetched_at timestamp_ntz")
    work = os.path.join(folder, "alerts")
    first = sorted((r.incident_id, r.poll_id) for r in
                   jobs.run_alert_stream(spark, landing, polls, state, ledger, zones, links, work).collect())
    # Incident 1 is announced by poll 1 and never again; 2 is outside at first and
    # announced when poll 3 moves it inside; poll 2 is invalid; 4 arrives with poll 3.
    assert first == [(1, 1), (2, 3), (4, 3)]
    again = sorted((r.incident_id, r.poll_id) for r in
                   jobs.run_alert_stream(spark, landing, polls, state, ledger, zones, links, work).collect())
    assert again == first
    current = {r.incident_id: r for r in jobs.current_incidents(spark, work, state).collect()}
    assert set(current) == {1, 2, 4} and float(current[1].latitude) == 33.6
    sent = {r.incident_id: r.sent_at for r in jobs.ledger_after_stream(spark, work, ledger).collect()}
    assert set(sent) == {1, 2, 4} and sent[2] == polls.where("poll_id = 3").first().landed_at


def test_poll_counts_restart(spark):
    folder, landing, polls, _ = setup(spark)
    work = os.path.join(folder, "counts")
    first = sorted(jobs.run_poll_counts(spark, landing, polls, work).collect())
    again = sorted(jobs.run_poll_counts(spark, landing, polls, work).collect())
    assert first == again
    by_id = {r.poll_id: r for r in first}
    assert (by_id[1].rows, by_id[1].distinct_ids, by_id[1].valid) == (3, 2, True)
    assert (by_id[2].rows, by_id[2].distinct_ids, by_id[2].valid) == (3, 1, False)
    assert (by_id[4].rows, by_id[4].valid) == (0, True)
    assert (by_id[5].rows, by_id[5].valid) == (0, False)


def test_windowed_counts_first_row_only(spark):
    folder, landing, polls, zones = setup(spark)
    work = os.path.join(folder, "windowed")
    out = sorted(jobs.run_windowed_zone_counts(spark, landing, polls, zones, work).collect())
    # Incidents 1 and 4 are first seen inside the square; 2 was first seen outside it.
    assert [(r.zone_name, r.day, r.incidents) for r in out] == [("Square", dt.date(2024, 3, 1), 2)]
    assert sorted(jobs.run_windowed_zone_counts(spark, landing, polls, zones, work).collect()) == out


def test_compaction_keeps_every_row(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    schema = "bid bigint, v string"
    for bid in range(10):
        folders.write_batch(spark.createDataFrame([(bid, f"r{bid}"), (bid, None)], schema), table, bid)

    def rows(before):
        return sorted((tuple(r) for r in folders.read_batches(spark, table, schema, before).collect()), key=repr)

    plain = {b: rows(b) for b in (None, 3, 6, 10)}
    # Too few new folders: nothing is written.
    assert not folders.compact(spark, table, schema, 2, every=3)
    assert folders.compact(spark, table, schema, 4, every=3)
    # A replayed batch finds its compaction done; the next needs three new folders.
    assert not folders.compact(spark, table, schema, 4, every=3)
    assert not folders.compact(spark, table, schema, 6, every=3)
    assert folders.compact(spark, table, schema, 7, every=3)
    # A compaction that never finished is ignored by readers and by later compactions.
    spark.createDataFrame([(99, "partial")], schema).write.parquet(folders.compact_path(table, 9) + "/part")
    assert {b: rows(b) for b in plain} == plain
    assert rows(3) == sorted(((b, v) for b in range(3) for v in (f"r{b}", None)), key=repr)
    # Readers bounded below a compaction read the older one plus batch folders.
    assert len(folders._sources(spark, table, 6)[1]) == 3
    assert len(folders._sources(spark, table, None)[1]) == 4


def test_streams_equal_with_compaction(spark):
    folder, landing, polls, zones = setup(spark)
    state = spark.createDataFrame([], INCIDENT_SCHEMA)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    links = spark.createDataFrame([], "long_url string, short_url string, fetched_at timestamp_ntz")
    work = os.path.join(folder, "alerts")
    out = jobs.run_alert_stream(spark, landing, polls, state, ledger, zones, links, work, compact_every=1)
    assert sorted((r.incident_id, r.poll_id) for r in out.collect()) == [(1, 1), (2, 3), (4, 3)]
    assert any(n.startswith("compact=") for n in os.listdir(os.path.join(work, "announced")))
    windowed = os.path.join(folder, "windowed")
    counts = jobs.run_windowed_zone_counts(spark, landing, polls, zones, windowed, compact_every=1)
    assert [(r.zone_name, r.day, r.incidents) for r in counts.collect()] == [("Square", dt.date(2024, 3, 1), 2)]
    assert any(n.startswith("compact=") for n in os.listdir(os.path.join(windowed, "firsts")))


def land_backlog(folder):
    """Made-up polls 1 to 6 whose rows share one file and whose entries share one manifest, newest first."""
    t0 = dt.datetime(2024, 3, 5, 6, 0)
    found = {
        1: [],
        2: [obj(1, "2024-03-04T10:00:00.000", lat="40.0"), obj(2, "2024-03-04T10:00:00.000", when="2024-05-20T08:00:00.000")],
        3: [obj(1, "2024-03-05T10:00:00.000"), obj(3, "2024-03-05T10:00:00.000", when="2024-03-01T08:00:00.000")],
        4: [obj(1, "2024-03-06T10:00:00.000", lat="33.6"), obj(4, "2024-03-06T10:00:00.000", when="2024-05-02T08:00:00.000")],
        5: [obj(5, "2024-03-06T10:00:00.000"), obj(None, "2024-03-06T10:00:00.000")],  # a row without a key: invalid
        6: [obj(3, "2024-03-07T10:00:00.000", when="2024-05-02T08:00:00.000"), obj(5, "2024-03-07T10:00:00.000", lat="40.0")],
    }
    found[5][1].pop("incident_id")
    os.makedirs(os.path.join(folder, "manifests"))
    rows = os.path.join(folder, "rows.json")
    with open(rows, "w") as fh:
        for pid, objects in reversed(found.items()):
            fh.writelines(json.dumps({"poll_id": pid, "row_no": i} | o) + "\n" for i, o in enumerate(objects))
    with open(os.path.join(folder, "manifests", "backlog.json"), "w") as fh:
        fh.writelines(json.dumps({"poll_id": pid, "files": [rows]}) + "\n" for pid in reversed(found))
    return [(pid, 1, t0 + dt.timedelta(hours=pid), t0 + dt.timedelta(hours=pid), "u", 200, HEADER) for pid in found]


def backlog(spark):
    folder, _, polls, zones = setup(spark)
    landing = os.path.join(folder, "backlog")
    polls = spark.createDataFrame(land_backlog(landing), polls.schema)
    return folder, os.path.join(landing, "manifests"), polls, zones


def test_alerts_of_many_polls_in_one_batch(spark):
    folder, landing, polls, zones = backlog(spark)
    # Stored before the first poll: 3 comes again with it only later, 9 never.
    stored = {"location": (-84.5, 33.5), "loaded_at": dt.datetime(2024, 1, 1)}
    names = INCIDENT_SCHEMA.fieldNames()
    state = spark.createDataFrame([tuple(({"incident_id": i} | stored).get(c) for c in names) for i in (3, 8, 9)], INCIDENT_SCHEMA)
    ledger = spark.createDataFrame([tuple(8 if c == "incident_id" else None for c in LEDGER_SCHEMA.fieldNames())], LEDGER_SCHEMA)
    links = spark.createDataFrame([], "long_url string, short_url string, fetched_at timestamp_ntz")
    work = os.path.join(folder, "alerts")
    out = jobs.run_alert_stream(spark, landing, polls, state, ledger, zones, links, work)
    # Poll 2 is the first with rows and announces what was waiting; 1 moves into the zone with poll 3.
    assert sorted((r.incident_id, r.poll_id) for r in out.collect()) == [(1, 3), (2, 2), (3, 2), (4, 4), (9, 2)]
    current = {r.incident_id: r for r in jobs.current_incidents(spark, work, state).collect()}
    assert set(current) == {1, 2, 3, 4, 5, 8, 9} and float(current[1].latitude) == 33.6 and float(current[5].latitude) == 40.0
    narrow = jobs.current_incidents(spark, work, state, ["location"])
    assert {r.incident_id: tuple(r) for r in narrow.collect()} == {i: (i, r.location) for i, r in current.items()}
    final = spark.createDataFrame([(1, dt.datetime(2024, 3, 5, 8))], "incident_id long, created_at timestamp_ntz")
    delays = {r.incident_id: r.delay_hours for r in jobs.alert_delay(out, final).collect()}
    assert delays == {1: 1.0, 2: None, 3: None, 4: None, 9: None}
    places = spark.createDataFrame([(1, (-84.5, 33.5)), (4, (-84.5, 33.5)), (2, (-84.5, 40.0))], "incident_id long, location struct<x double, y double>")
    assert [tuple(r) for r in jobs.zone_alert_counts(out, places, zones).collect()] == [("Square", dt.date(2024, 3, 1), 2)]


def test_watermark_moves_within_a_batch(spark):
    folder, landing, polls, zones = backlog(spark)
    out = jobs.run_windowed_zone_counts(spark, landing, polls, zones, os.path.join(folder, "windowed"))
    # After poll 2 the watermark is 20 April: the first row of 3 is too late, and its next one never counts.
    assert sorted((r.day, r.incidents) for r in out.collect()) == [(dt.date(2024, 5, 2), 1), (dt.date(2024, 5, 20), 1)]


def test_poll_counts_of_shared_files(spark):
    folder, landing, polls, _ = backlog(spark)
    counts = jobs.run_poll_counts(spark, landing, polls, os.path.join(folder, "counts")).collect()
    assert sorted((r.poll_id, r.rows, r.distinct_ids, r.valid) for r in counts) == [
        (1, 0, 0, True), (2, 2, 2, True), (3, 2, 2, True), (4, 2, 2, True), (5, 2, 1, False), (6, 2, 2, True)]


def test_rows_landed_as_parquet(spark):
    folder, _, _, _ = backlog(spark)
    landed = spark.read.schema(ROW_FILE_SCHEMA).json(os.path.join(folder, "backlog", "rows.json"))
    columnar, lines = os.path.join(folder, "columnar"), os.path.join(folder, "lines")
    landed.where("poll_id < 4").write.parquet(columnar)
    landed.where("poll_id = 4").write.json(lines)
    files = {f: [os.path.join(f, n) for n in os.listdir(f) if n.startswith("part-")] for f in (columnar, lines)}
    manifests = spark.createDataFrame([(2, files[columnar]), (3, files[columnar]), (4, files[lines])], MANIFEST_SCHEMA)

    def found(rows):
        return sorted(rows.collect(), key=lambda r: (r.poll_id, r.row_no))

    assert found(manifest_rows(manifests)) == found(landed.where("poll_id IN (2, 3, 4)"))
    assert found(manifest_rows(manifests.where("poll_id = 3"))) == found(landed.where("poll_id = 3"))
