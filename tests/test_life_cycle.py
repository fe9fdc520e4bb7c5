"""Reloads, views, long texts and hot keys. Postings here are made up for the tests."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators.checks import orphan_count
from starmart.operators.graph import connected_components
from starmart.plans import audits, model, reports, warehouse, warehouse_analytics as wa
from starmart.schemas import POSTING_SCHEMA


def _postings(spark, n, title="t", company="Acme"):
    rows = [(f"P{i}", company, "Cork", "IT", title, None, (30, None, f"A{i}", "1600000000", "Active"),
             [(30, "1600000000", "F", "L", ["sql"])]) for i in range(n)]
    return spark.createDataFrame(rows, POSTING_SCHEMA)


def _write(df, source):
    df.write.mode("overwrite").parquet(f"{source}/postings.parquet")


def test_long_texts_are_kept_whole(spark, scratch):
    wh = warehouse.Warehouse(spark, scratch)
    warehouse.refresh(wh, _postings(spark, 2, title="x" * 5000))
    assert [len(r.job) for r in reports.title_applications(wh).collect()] == [5000]


def test_views_follow_reloads(spark, scratch):
    for n in (3, 5, 2):
        _write(_postings(spark, n), scratch)
        wh, _ = warehouse.full_refresh(spark, scratch)
        if n == 3:
            assert len(reports.register_views(wh)) == 6
        assert spark.table("vw_report_1").first().applications == n
    for name, build in reports.REPORTS.items():
        assert spark.table(name).exceptAll(build(wh)).count() == 0


def test_failed_table_load_leaves_the_old_one(spark, scratch):
    _write(_postings(spark, 3), scratch)
    before = warehouse.current_warehouse(spark, scratch).table("dt_company").count()

    def failing(wh):
        warehouse.load_dim_company(wh, _postings(spark, 3))
        raise RuntimeError

    with pytest.raises(RuntimeError):
        warehouse.reload_table(spark, scratch, "dt_company", failing)
    assert warehouse.current_warehouse(spark, scratch).table("dt_company").count() == before


def test_advert_versions_compare_only_repeated_ids(spark, scratch):
    columns = ("id string, activedays string, applyurl string, benefits string, publicationdatetime string, "
               "status string, title string")
    rows = [("A", "1", "u", None, "p", "s", "t"), ("A", None, "u", None, "p", "s", "T"), ("B", "1", "u", "b", "p", "s", "t"),
            ("C", None, "u", "b", "p", "s", "t"), ("C", None, "u", "b", "p", "s", "t"), (None, "1", "u", "b", "p", "s", "t"),
            (None, "2", "u", "b", "p", "s", "t")]
    wh = warehouse.Warehouse(spark, scratch)
    spark.createDataFrame(rows, columns).write.parquet(wh.path("dt_advert"))
    found = audits.advert_versions(wh)
    assert {r.id: (r.versions, r.differing) for r in found.collect()} == {
        "A": (2, ["activedays", "title"]), "C": (2, []), None: (2, ["activedays"])}
    # An Expand would copy every row for each column.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_repeated_adverts_move_no_other_rows(spark, scratch):
    wh = warehouse.Warehouse(spark, scratch)
    spark.range(1000).selectExpr("concat('A', least(id, 997)) AS id", *[f"'x' AS {c}" for c in audits._VERSION_COLUMNS]) \
        .write.parquet(wh.path("dt_advert"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for a dimension that Spark estimates as too large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = audits.advert_versions(wh)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("A997", 3, [])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_first_table_load_builds_the_fact_once(spark, scratch, monkeypatch):
    _write(_postings(spark, 3), scratch)
    loads, load_fact = [], warehouse.load_fact
    monkeypatch.setattr(warehouse, "load_fact", lambda *a: loads.append(1) or load_fact(*a))
    assert warehouse.load_fact_table(spark, scratch).count() == 3
    assert len(loads) == 1
    assert warehouse.load_fact_table(spark, scratch).count() == 3
    assert len(loads) == 2


def test_applications_stay_with_their_posting_until_they_have_keys(spark, scratch):
    people = [(30, "1600000000", "F", None, ["sql", None, "r"]), None, (None, "n/a", None, "L", None), (0, None, "F", "L", [])]
    # Two spellings share a checksum, and one advert has two versions.
    rows = [(f"P{i}", company, "Cork", "IT", title, None, (30, None, advert, "1600000000", "Active"), people)
            for i, (company, title, advert) in enumerate([("Acme", "t", "A0"), ("ACME", "t", "A1"), ("Acme", "u", "A1")])]
    postings = spark.createDataFrame(rows, POSTING_SCHEMA)
    wh = warehouse.Warehouse(spark, scratch)
    warehouse.refresh(wh, postings)
    stored = spark.read.parquet(wh.staging("ft_applicants"))
    assert stored.groupBy("postingid").count().sort("postingid").collect() == [("P0", 1), ("P1", 2), ("P2", 2)]
    fact = wh.table("ft_applicants")
    want = model.fact_rows(model.stage_applications(postings), wh.table("dt_advert"), wh.table("dt_company"),
                           wh.table("dt_date"))
    got = fact.select(want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert sorted(r.applicantid for r in fact.collect()) == list(range(1, want.count() + 1))


def _codecs(folder):
    files = [pq.ParquetFile(p).metadata for p in Path(folder).rglob("*.parquet")]
    return {f.row_group(0).column(0).compression for f in files if f.num_row_groups}


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    wh = warehouse.Warehouse(spark, scratch)
    warehouse.refresh(wh, _postings(spark, 3))
    assert _codecs(scratch) == {"ZSTD"}


def test_monthly_export_is_compressed_with_zstd(spark, scratch):
    wh = warehouse.Warehouse(spark, f"{scratch}/tables")
    warehouse.refresh(wh, _postings(spark, 3))
    assert wa.export_partitioned_fact(wh, f"{scratch}/months").first().rows == 3
    assert _codecs(f"{scratch}/months") == {"ZSTD"}


KEYS = """
import sys
from pyspark.sql import SparkSession, functions as F
from starmart.operators.surrogate import assign_surrogate_keys
spark = SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false").getOrCreate()
rows = spark.range(30000).select((F.col("id") * 7 % 30011).alias("a"))
print("sum", assign_surrogate_keys(rows, "k").agg(F.sum(F.xxhash64("a", "k") % 1000003)).first()[0])
"""


def test_keys_do_not_depend_on_cores():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = {subprocess.run([sys.executable, "-c", KEYS, f"local[{n}]"], cwd=root, capture_output=True, text=True,
                            check=True, env=os.environ | {"PYTHONPATH": root}).stdout.strip() for n in (2, 4)}
    assert len(found) == 1 and "sum" in found.pop()


def test_long_chain_of_links(spark):
    nodes = spark.range(300).select(F.col("id").alias("node"), F.col("id").alias("label"))
    links = nodes.select("node", F.col("node").alias("hub")).unionByName(
        nodes.where("node > 0").select("node", (F.col("node") - 1).alias("hub")))
    assert [r.component for r in connected_components(nodes, links).select("component").distinct().collect()] == [0]


def test_orphans_are_counted_per_key(spark):
    child = spark.range(900).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    child = child.unionByName(spark.createDataFrame([(None,)], "k bigint"))
    counted = orphan_count(child, "k", spark.range(100).withColumnRenamed("id", "p"), "p", "r")
    assert counted.first().orphan_rows == sum(1 for i in range(900) if i % 3 and i >= 100) + 1
    plan = counted._jdf.queryExecution().executedPlan().toString()
    # Plans read upwards: the count per key stands below the join.
    assert plan.index("partial_count(1)") > plan.index("LeftOuter")


def test_fact_scans_postings_once_without_broadcasts(spark, data_dir):
    postings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "postings.parquet"))
    maps = (spark.createDataFrame([(1, "A")], "advertid int, id string"),
            spark.createDataFrame([(1, "1")], "companyid int, firmidcrc32 string"))
    days = spark.createDataFrame([(1, "2000-01-01")], "dateid int, day_date string")
    rows = model.fact_rows(model.stage_applications(postings), *maps, days, 10, 10, broadcast_limit=0)
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_export_after_postings_shrink(spark, scratch):
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    for postings in (_postings(spark, 4), _postings(spark, 2).withColumn("applicants", F.transform(
            "applicants", lambda a: a.withField("applicationDate", F.lit("1500000000"))))):
        warehouse.refresh(wh, postings)
        out = wa.export_partitioned_fact(wh, f"{scratch}/fact").collect()
        assert sum(r.rows for r in out) == wh.table("ft_applicants").count()


def test_dotted_names_give_one_row(spark):
    from starmart.operators.profiling import field_types, json_records

    lines = spark.createDataFrame([("f", '{"a.b":1,"a":{"b":1}}')], "file_name string, line string")
    found = [tuple(r) for r in field_types(json_records(lines, "file_name"), "file_name").collect()]
    assert len(found) == len(set(found)) == 2


def test_refresh_from_json_folder(spark, scratch):
    lines = ['{"id":"P1","company":"Acme","adverts":{"id":"A1","publicationDateTime":1600000000,"activeDays":3},'
             '"applicants":[{"age":30,"applicationDate":"1600000000"}]}', "{broken", ""]
    os.makedirs(f"{scratch}/raw/jobs")
    with open(f"{scratch}/raw/jobs/1.json", "w") as file:
        file.write("\n".join(lines))
    for _ in range(2):
        wh, counts = warehouse.refresh_from_json(spark, f"{scratch}/raw/jobs", f"{scratch}/wh")
        assert (counts["dt_company"], counts["dt_advert"], counts["ft_applicants"]) == (2, 1, 1)
        assert warehouse.stored_warehouse(spark, f"{scratch}/wh").table("ft_applicants").first().age == 30


def test_trial_load_takes_the_first_records_of_a_file(spark, scratch):
    # Made-up lines: a blank one, a broken one, two records in an array, and more than the sample holds.
    lines = ["", "{broken", '[{"company":"A"},{"company":"B"}]', *(f'{{"company":"C{i}"}}' for i in range(30))]
    with open(f"{scratch}/file.json", "w") as out:
        out.write("\n".join(lines))
    for _ in range(2):
        counts = warehouse.trial_load_from_json(spark, f"{scratch}/file.json", f"{scratch}/dev", records=5)
        assert counts == {"dt_date": 100, "dt_date_advert": 100, "dt_company": 5, "dt_advert": 0, "ft_applicants": 0}
    companies = {r.company for r in spark.read.parquet(f"{scratch}/dev/tmp_companies_dt").collect()}
    assert companies == {"no_data", "A", "B", "C0", "C1"}
