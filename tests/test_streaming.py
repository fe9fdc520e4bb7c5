"""Streaming jobs give the batch result whatever the arrival order and restarts.

The files, postings and feed rows are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from starmart.streaming import feed as sfeed
from starmart.streaming.upsert import upsert
from tests.test_keys_and_incremental import _feed, _snap, _t, _app

FILES = {
    "raw/jobs/01-001.json": ['{"id":"P1","adverts":{"id":"A1","publicationDateTime":"1600000000"}}', "",
                             '[{"id":"P2"},{"id":"P3"}]'],
    "raw/jobs/01-002.json": ["{broken", '{"id":"P4","company":"Caf\\u00e9"}'],
    "raw/jobs/02-001.json": ['{"id":"P5","applicants":[{"age":3}]}'],
}


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


FEED = [
    _snap(1, _t(1, 1), _t(1), "A1", "Active", applicants=[_app("F1", "1600000000"), None]),
    _snap(2, _t(1, 2), _t(1, 1), "A1", "Closed", applicants=[_app("F2", "1600086400")]),
    _snap(2, _t(1, 2), _t(1, 1), "A1", "Closed", applicants=[_app("F2", "1600086400")]),
    _snap(3, _t(5), _t(1, 3), "A2", "Active", applicants=[_app("F3", "n/a")]),
    _snap(4, _t(6), _t(1), "A1", "Older", applicants=[]),
    _snap(4, _t(6), _t(1), "A1", "Older", applicants=[]),
    _snap(5, _t(7), None, "A3", "x", applicants=[_app("F4", "1600000000")]),
]


def _run(spark, scratch, start):
    feed = _feed(spark, FEED)
    landing = os.path.join(scratch, "landing")
    for i, day in enumerate((1, 5, 6, 7)):
        feed.where(F.dayofmonth("ingested_at") == day).coalesce(1).write.parquet(f"{landing}/arrival_{i}")
        stream = sfeed.feed_stream(spark, landing, feed.schema)
        start(stream, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")).awaitTermination()
    return os.path.join(scratch, "sink")


def test_daily_applications_stream(spark, scratch):
    got = {r.day: r.applications for r in sfeed.daily_applications(spark, _run(spark, scratch, sfeed.start_daily_applications)).collect()}
    assert got == {"2020-09-13": 2, "2020-09-14": 1}


def test_latest_status_stream(spark, scratch):
    rows = sfeed.latest_status(spark, _run(spark, scratch, sfeed.start_latest_status)).collect()
    got = {r.advert_id: (r.status, r.delivery_id) for r in rows}
    assert got == {"A1": ("Closed", 2), "A2": ("Active", 3)}


def test_late_arrivals_stream(spark, scratch):
    rows = sfeed.late_arrivals(spark, _run(spark, scratch, sfeed.start_late_arrivals)).collect()
    got = {r.arrival_day: (r.deliveries, r.late, r.max_lag_seconds) for r in rows}
    assert got == {"2022-01-01": (2, 0, 3600), "2022-01-05": (1, 1, 4 * 86400 - 3 * 3600),
                   "2022-01-06": (1, 1, 5 * 86400), "2022-01-07": (1, 0, None)}


def test_hourly_watermark_stream(spark, scratch):
    # The last snapshot moves the watermark past all earlier hours.
    feed = _feed(spark, [*FEED, _snap(6, _t(8), _t(8), "A1", "Active")])
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "hours")
    for i, day in enumerate((1, 5, 6, 7, 8)):
        feed.where(F.dayofmonth("ingested_at") == day).coalesce(1).write.parquet(f"{landing}/arrival_{i}")
        stream = sfeed.feed_stream(spark, landing, feed.schema)
        sfeed.start_hourly_snapshots(stream, table, os.path.join(scratch, "ckpt")).awaitTermination()
    hours = {(r.h, r.snapshots) for r in spark.read.parquet(table).selectExpr(
        "(unix_seconds(hour_start) - unix_seconds(timestamp'2022-01-01 00:00:00Z')) div 3600 AS h", "snapshots").collect()}
    # The redelivered snapshot counts once; the one of hour 0 that came five days late is dropped.
    assert hours == {(0, 1), (1, 1), (3, 1)}


def test_sink_is_the_table_itself(spark, scratch):
    """Any reader finds the current rows in the folder, and a batch that is applied again changes nothing."""
    table = os.path.join(scratch, "table")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def put(batch: str, *rows):
        upsert(spark.createDataFrame(rows, "k string, n bigint"), batch, table, ["k"], merge, buckets=4)
        return {r.k: r.n for r in spark.read.parquet(table).collect()}

    assert put("first", ("a", 1), ("b", 2), (None, 1)) == {"a": 1, "b": 2, None: 1}
    assert put("second", ("a", 5), ("c", 1)) == {"a": 6, "b": 2, "c": 1, None: 1}
    assert put("second", ("a", 5), ("c", 1)) == {"a": 6, "b": 2, "c": 1, None: 1}


def test_sessions_stream(spark, scratch):
    day, start = 86400, 1600000000
    applied = [(1, 0, "A1"), (2, 16, "A2"), (3, 8, "A1"), (4, 7, "A1"), (5, 24, None)]
    feed = _feed(spark, [_snap(n, _t(n), _t(n), advert, "Active", applicants=[_app("F", str(start + days * day)), _app("G", "n/a")])
                         for n, days, advert in applied])
    landing = os.path.join(scratch, "landing")
    found = []
    for n in range(1, 6):
        feed.where(F.col("delivery_id") == n).coalesce(1).write.parquet(f"{landing}/arrival_{n}")
        stream = sfeed.feed_stream(spark, landing, feed.schema)
        sfeed.start_applications(stream, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")).awaitTermination()
        rows = sfeed.sessions(spark, os.path.join(scratch, "sink")).selectExpr(
            f"(unix_seconds(started_at) - {start}) div {day} AS a", f"(unix_seconds(ended_at) - {start}) div {day} AS z",
            "applications", "adverts").collect()
        found.append(sorted(map(tuple, rows)))
    # The fourth, late delivery joins the first application with the third; exactly seven days are no pause.
    assert found == [[(0, 0, 1, 1)], [(0, 0, 1, 1), (16, 16, 1, 1)], [(0, 0, 1, 1), (8, 8, 1, 1), (16, 16, 1, 1)],
                     [(0, 8, 3, 1), (16, 16, 1, 1)], [(0, 8, 3, 1), (16, 16, 1, 1), (24, 24, 1, 0)]]


def test_readers_before_any_batch(spark, scratch):
    assert sfeed.daily_applications(spark, scratch).count() == 0
    assert sfeed.latest_status(spark, scratch).count() == 0
    assert sfeed.late_arrivals(spark, scratch).count() == 0
    assert sfeed.sessions(spark, scratch).count() == 0


def test_a_batch_takes_all_deliveries_that_have_arrived(spark, scratch):
    feed = _feed(spark, FEED)
    landing = os.path.join(scratch, "landing")
    feed.repartition(4, "delivery_id").write.parquet(landing)
    query = sfeed.start_late_arrivals(sfeed.feed_stream(spark, landing, feed.schema), os.path.join(scratch, "sink"),
                                      os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
    assert sum(r.deliveries for r in sfeed.late_arrivals(spark, os.path.join(scratch, "sink")).collect()) == 5
