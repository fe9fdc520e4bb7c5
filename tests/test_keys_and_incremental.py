"""Surrogate keys, incremental merges, upserts and append-once runs.

Feed rows and names here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators.surrogate import assign_surrogate_keys, key_rows
from starmart.plans.incremental import (
    publish_advert_upsert,
    publish_company_merge,
    append_new_applications,
    merge_companies,
    upsert_adverts,
)
from starmart.schemas import POSTING_SCHEMA


def test_keys_are_dense_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 1700).alias("a"), (F.col("id") % 7).alias("b"))
    k1 = assign_surrogate_keys(df, "k", buckets=5)
    rows1 = sorted((r.a, r.b, r.k) for r in k1.collect())
    assert sorted(r[2] for r in rows1) == list(range(1, 5001))
    k2 = assign_surrogate_keys(df.repartition(13).orderBy(F.rand(3)), "k", buckets=5)
    rows2 = sorted((r.a, r.b, r.k) for r in k2.collect())
    # Identical rows may trade keys; every distinct row keeps its set of keys.

    assert {(a, b): None for a, b, _ in rows1} == {(a, b): None for a, b, _ in rows2}
    keys1 = {}
    for a, b, k in rows1:
        keys1.setdefault((a, b), []).append(k)
    keys2 = {}
    for a, b, k in rows2:
        keys2.setdefault((a, b), []).append(k)
    assert keys1 == keys2


def test_key_count_and_checks(spark):
    df = spark.createDataFrame([("x",), ("yy",), (None,)], "s string")
    kr = key_rows(df, "k", buckets=3, checks={"wide": F.max(F.length("s"))})
    assert kr.count == 3 and kr.checks["wide"] == 2
    assert sorted(r.k for r in kr.rows.collect()) == [1, 2, 3]


STORED_COMPANIES = [(5, "1", "Dublin", "Acme", "IT"), (9, "2", "Cork", "Beta", "Retail")]


def _postings(spark, rows):
    return spark.createDataFrame(rows, POSTING_SCHEMA)


def _posting(pid, company, city, sector, advert=None, applicants=None):
    return (pid, company, city, sector, "t", None, advert, applicants)


def test_company_merge_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame(STORED_COMPANIES, "companyid bigint, firmidcrc32 string, city string, company string, sector string")
    postings = _postings(spark, [_posting("P1", "Acme", "Dublin", "IT"), _posting("P2", "ACME", "Dublin", "IT"),
                                 _posting("P3", None, None, None)])
    merged = merge_companies(stored, postings, buckets=3)
    rows = {(r.company, r.city, r.sector): (r.companyid, r.is_new) for r in merged.collect()}
    assert rows[("Acme", "Dublin", "IT")] == (5, False)
    assert rows[("Beta", "Cork", "Retail")] == (9, False)
    new = sorted(v[0] for k, v in rows.items() if v[1])
    assert new == [10, 11]
    again = merge_companies(merged.drop("is_new"), postings, buckets=3)
    assert again.where("is_new").count() == 0 and again.count() == 4


ADVERT = "advertid bigint, dateadvertid int, publicationdatetime string, id string, activedays string, applyurl string, status string, benefits string, title string"


def _feed(spark, rows):
    schema = "delivery_id bigint, ingested_at timestamp, captured_at timestamp, source_file string, " + \
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POSTING_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def _t(day, hour=0):
    return dt.datetime(2022, 1, day, hour, tzinfo=dt.timezone.utc)


def _snap(delivery, ingested, captured, advert_id, status, pub="1600000000", applicants=None):
    advert = (7, None, advert_id, pub, status)
    return (delivery, ingested, captured, "f", "P", "Acme", "Dublin", "IT", "t", ["x"], advert, applicants)


def test_advert_upsert(spark):
    stored = spark.createDataFrame(
        [(1, 7562, "1600000000", "A1", "30", "u", "Active", "", "t"),
         (2, 7562, "1600000000", "A1", "31", "u", "Draft", "", "t"),
         (3, 7562, "1600000000", "A9", None, "u", "Active", "", "t")], ADVERT)
    feed = _feed(spark, [
        _snap(1, _t(1), _t(1), "A1", "Closed"),
        _snap(2, _t(2), _t(3), "A1", "Inactive"),
        _snap(3, _t(9), _t(2), "A1", "Late older"),           # captured earlier: loses
        _snap(4, _t(4), _t(4), "A1", "Bad day", pub="n/a"),   # no day: ignored
        _snap(5, _t(5), None, "A1", "No capture"),            # ignored
        _snap(6, _t(5), _t(5), "A7", "Active"),
        _snap(6, _t(5), _t(5), "A7", "Active"),               # redelivery
    ])
    out = {(r.advertid, r.id): (r.status, r.change) for r in upsert_adverts(stored, feed, buckets=2).collect()}
    assert out == {(1, "A1"): ("Inactive", "updated"), (2, "A1"): ("Inactive", "updated"),
                   (3, "A9"): ("Active", "unchanged"), (4, "A7"): ("Active", "inserted")}


def test_merges_go_on_from_what_they_published(spark, scratch):
    loaded = spark.createDataFrame([(5, "1", "Dublin", "Acme", "IT")],
                                   "companyid bigint, firmidcrc32 string, city string, company string, sector string")
    runs = []
    for company in ("First", "Second", "Second"):
        postings = spark.createDataFrame([_posting("P1", company, "Cork", "IT")], POSTING_SCHEMA)
        merged = publish_company_merge(loaded, postings, f"{scratch}/companies")
        runs.append({r.company: (r.companyid, r.is_new) for r in merged.collect()})
    assert runs[0] == {"Acme": (5, False), "First": (6, True)}
    assert runs[1] == runs[2] == {"Acme": (5, False), "First": (6, True), "Second": (7, True)}

    adverts = spark.createDataFrame([(3, 7562, "1600000000", "A9", None, "u", "Active", "", "t")], ADVERT)
    runs = []
    for snap in (_snap(1, _t(1), _t(5), "A1", "Active"), _snap(2, _t(2), _t(2), "A1", "Older"),
                 _snap(3, _t(3), _t(6), "A9", "Closed"), _snap(3, _t(3), _t(6), "A9", "Closed")):
        out = publish_advert_upsert(adverts, _feed(spark, [snap]), f"{scratch}/adverts")
        runs.append({r.id: (r.advertid, r.status, r.change) for r in out.collect()})
    assert runs[0] == runs[1] == {"A9": (3, "Active", "unchanged"), "A1": (4, "Active", "inserted")}
    assert runs[2] == runs[3] == {"A9": (3, "Closed", "updated"), "A1": (4, "Active", "inserted")}


def _app(first, date, age=30):
    return (age, date, first, "L", ["sql"])


def test_append_once_whatever_the_runs(spark, scratch):
    rows = [
        _snap(1, _t(1), _t(1), "A1", "Active", applicants=[_app("F1", "1600000000"), None]),
        _snap(2, _t(2), _t(2), "A1", "Active", applicants=[_app("F1", "1600000000"), _app("F2", "1")]),
        _snap(2, _t(2), _t(2), "A1", "Active", applicants=[_app("F1", "1600000000"), _app("F2", "1")]),
        _snap(3, _t(3), _t(3), None, "Active", applicants=[_app(None, None, None)]),
        _snap(4, _t(4), _t(4), None, "Active", applicants=[_app(None, None, None)]),
    ]
    feed = _feed(spark, rows)
    one = os.path.join(scratch, "one")
    append_new_applications(spark, feed, one)
    split = os.path.join(scratch, "split")
    for day in (1, 2, 2, 3, 4, 4):  # days 2 and 4 are run twice, as after a restart
        append_new_applications(spark, feed.where(F.dayofmonth(F.col("ingested_at")) == day), split)
    def read(p):
        return sorted((tuple(r) for r in spark.read.parquet(f"{p}/rows").collect()), key=repr)
    assert read(one) == read(split)
    got = read(one)
    assert len(got) == 3
    firsts = {r[1]: r[6] for r in got}
    assert firsts == {"F1": 1, "F2": 2, None: 3}


def test_hot_key_split_join_equals_plain_join(spark, data_dir):
    from starmart.plans import model
    from starmart.operators.calendar import calendar
    from starmart.plans.warehouse import current_warehouse
    from starmart.sources.tables import read_source

    source = os.path.join(data_dir, "sf0.01")
    wh = current_warehouse(spark, source)
    staged = model.stage_applications(read_source(spark, source, "postings"))
    args = (staged, wh.table("dt_advert").select("advertid", "id"),
            wh.table("dt_company").select("companyid", "firmidcrc32"), calendar(spark))
    broadcast = model.fact_rows(*args, advert_rows=10, company_rows_count=10)
    split = model.fact_rows(*args, advert_rows=10, company_rows_count=10, broadcast_limit=0)
    assert broadcast.exceptAll(split).count() == 0 and split.exceptAll(broadcast).count() == 0
    assert split.count() == wh.table("ft_applicants").count()


def _refresh(spark, source, root, feed=None):
    from starmart.plans.incremental import apply_feed
    from starmart.sources.tables import read_source

    feed = read_source(spark, source, "posting_feed") if feed is None else feed
    return {r.table_name: (r.rows, r.new_rows) for r in apply_feed(
        spark, feed, read_source(spark, source, "loaded_companies"), read_source(spark, source, "loaded_adverts"),
        root).collect()}


def _fact(spark, root):
    from starmart.sources.versions import Versions

    return spark.read.parquet(*Versions(spark, root).latest()["fact"])


def test_incremental_refresh_applies_each_delivery_once(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    first = _refresh(spark, source, scratch)
    assert first["ft_applicants"][0] == first["ft_applicants"][1] > 0
    again = _refresh(spark, source, scratch)
    assert again == {t: (rows, 0) for t, (rows, _) in first.items()}
    keys = _fact(spark, scratch).agg(F.min("applicantid"), F.max("applicantid"), F.count("*")).first()
    assert keys[0] == 1 and keys[1] == keys[2]
    assert _fact(spark, scratch).where("postingid != 'no_data' AND skills != 'no_data'").count() > 0


def test_incremental_refresh_stopped_after_each_write(spark, data_dir, scratch, monkeypatch):
    from starmart.plans import incremental

    source = os.path.join(data_dir, "sf0.001")
    _refresh(spark, source, f"{scratch}/whole")
    want = sorted(tuple(r) for r in _fact(spark, f"{scratch}/whole").drop("applicantid").collect())
    write, done = incremental.overwrite_parquet, []

    def stopping(df, path, *args):
        write(df, path, *args)
        done.append(path)
        if len(done) == stop_after:
            raise InterruptedError

    monkeypatch.setattr(incremental, "overwrite_parquet", stopping)
    for stop_after in (1, 4, 7):
        done.clear()
        try:
            _refresh(spark, source, f"{scratch}/stopped")
        except InterruptedError:
            continue
        raise AssertionError("the run was not stopped")
    monkeypatch.undo()
    _refresh(spark, source, f"{scratch}/stopped")
    assert sorted(tuple(r) for r in _fact(spark, f"{scratch}/stopped").drop("applicantid").collect()) == want


def test_application_waits_for_its_advert(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    early = (1, _t(1), None, "f", "P", "Acme", "Dublin", "IT", "t", ["x"], (7, None, "LATE", "1600000000", "Active"),
             [_app("Waiting", "1600000000")])
    assert _refresh(spark, source, scratch, _feed(spark, [early]))["ft_applicants"] == (0, 0)
    advert = _snap(2, _t(2), _t(2), "LATE", "Active")
    assert _refresh(spark, source, scratch, _feed(spark, [early, advert]))["ft_applicants"] == (1, 1)
    assert _fact(spark, scratch).first().firstname == "Waiting"


def test_status_history_update_equals_rebuild(spark, data_dir):
    from starmart.plans import feed as F_

    source = os.path.join(data_dir, "sf0.01")
    from starmart.sources.tables import read_source
    feed = read_source(spark, source, "posting_feed")
    full = F_.status_history(feed)
    # Split by arrival: late snapshots in the second part fall before current versions.
    cut = feed.agg(F.percentile_approx(F.unix_seconds("ingested_at"), 0.5)).first()[0]
    first = feed.where(F.unix_seconds("ingested_at") <= cut)
    second = feed.where(F.unix_seconds("ingested_at") > cut)
    log0 = F_.snapshot_log_rows(first)
    hist0 = F_.history_from_log(log0)
    hist1, _ = F_.update_status_history(hist0, log0, second)
    assert full.exceptAll(hist1).count() == 0 and hist1.exceptAll(full).count() == 0


def test_keys_when_copies_hold_a_third_of_the_rows(spark):
    distinct = spark.range(0, 600_000).select(F.col("id").alias("a"), (F.col("id") % 11).cast("string").alias("b"))
    copies = spark.range(0, 300_000).select(F.lit(-1).cast("bigint").alias("a"), F.lit("hot").alias("b"))
    df = distinct.unionByName(copies)
    kr = key_rows(df, "k", buckets=8)
    assert kr.copy_safe and kr.count == 900_000
    stats = kr.rows.agg(F.min("k"), F.max("k"), F.count("*"), F.count_distinct("k")).first()
    assert tuple(stats) == (1, 900_000, 900_000, 900_000)
    assert kr.rows.drop("k").exceptAll(df).count() == 0 and df.exceptAll(kr.rows.drop("k")).count() == 0
    # The same input gives the same keys again.
    again = key_rows(df, "k", buckets=8).rows
    assert again.exceptAll(kr.rows).count() == 0


@pytest.mark.parametrize("copies", [0, 150_000])
def test_rows_that_take_ranges_of_keys(spark, copies):
    rows = spark.range(150_000).select("id", (F.col("id") % 4).alias("n"))
    df = rows.unionByName(spark.range(copies).select(F.lit(-1).cast("bigint").alias("id"), F.lit(3).cast("bigint").alias("n")))
    kr = key_rows(df, "k", buckets=4, size="n")
    assert kr.copy_safe == bool(copies) and kr.count == 225_000 + 3 * copies
    keys = kr.rows.where("n > 0").select(F.explode(F.sequence("k", (F.col("k") + F.col("n") - 1).cast("int"))).alias("k"))
    stats = keys.agg(F.min("k"), F.max("k"), F.count("*"), F.count_distinct("k")).first()
    assert tuple(stats) == (1, kr.count, kr.count, kr.count)
    assert key_rows(df.repartition(5), "k", buckets=4, size="n").rows.exceptAll(kr.rows).count() == 0


def test_change_runs_split_a_hot_key_over_partitions(spark):
    from starmart.operators.history import change_runs, type2_history

    statuses = ["a", "a", "b", "b", "b", "a", "c", "c", "a", "a"]
    rows = [("H", i, statuses[(i // 3) % len(statuses)]) for i in range(600)]
    rows += [("A", i, "x" if i < 3 else "y") for i in range(5)] + [("Z", 0, None), ("Z", 1, None), ("Z", 2, "q")]
    df = spark.createDataFrame(rows, "k string, t int, s string")
    got = {(r.k, r.t): (r._prev, r._start, r._run) for r in
           change_runs(df, "k", ["t"], F.col("s"), partitions=7, split=True).collect()}
    want, last = {}, {}
    for k, t, s in sorted(rows, key=lambda r: (r[0], r[1])):
        prev, run = last.get(k, (None, 0))
        start = 1 if k not in last or prev != s else 0
        want[(k, t)] = (prev if k in last else None, start, run + start)
        last[k] = (s, run + start)
    assert got == want
    plain = {(r.k, r.t): (r._prev, r._start, r._run) for r in
             change_runs(df, "k", ["t"], F.col("s"), split=False).collect()}
    assert plain == want
    hist = type2_history(df, "k", "t", "t", F.col("s"), "s").collect()
    assert len(hist) == sum(v[1] for v in want.values())
    assert sum(1 for r in hist if r.is_current) == 3


def test_change_runs_detect_a_hot_key(spark):
    from starmart.operators.history import change_runs

    hot = spark.range(0, 300_000).select(F.lit("H").alias("k"), F.col("id").alias("t"),
                                         (F.col("id") / 1000).cast("int").cast("string").alias("s"))
    cold = spark.range(0, 2_000).select((F.col("id") % 40).cast("string").alias("k"), F.col("id").alias("t"),
                                        (F.col("id") % 3).cast("string").alias("s"))
    df = hot.unionByName(cold)
    auto = change_runs(df, "k", ["t"], F.col("s"), partitions=8)
    assert "ExistingRDD" in auto._jdf.queryExecution().executedPlan().toString()
    plain = change_runs(df, "k", ["t"], F.col("s"), split=False)
    assert auto.exceptAll(plain).count() == 0 and plain.exceptAll(auto).count() == 0
