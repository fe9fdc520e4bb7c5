"""Loaded tables equal the reference SQL's tables, surrogate key values aside."""

import os

import pytest

from starmart.plans import warehouse, warehouse_analytics as wa
from starmart.plans.reference_sql import with_warehouse_tables
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "dt_company": ("SELECT firmidcrc32, city, company, sector FROM dt_company",
                   lambda wh: wh.table("dt_company").drop("companyid")),
    "dt_advert": ("SELECT dateadvertid, publicationdatetime, id, activedays, applyurl, status, benefits, title FROM dt_advert",
                  lambda wh: wh.table("dt_advert").drop("advertid")),
    "dt_date": ("SELECT * FROM dt_date", lambda wh: wh.table("dt_date")),
    "ft_applicants": (
        "SELECT c.company, c.city, c.sector, a.id, a.status, a.benefits, f.dateid, f.applicationdate, f.age, "
        "f.postingid, f.firstname, f.lastname, f.skills FROM ft_applicants f "
        "JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)",
        lambda wh: wh.table("ft_applicants").join(wh.table("dt_company"), "companyid")
        .join(wh.table("dt_advert"), "advertid").select(
            "company", "city", "sector", "id", "status", "benefits", "dateid", "applicationdate", "age",
            "postingid", "firstname", "lastname", "skills")),
    "snowflake": (
        "SELECT c.company, c.city, c.sector, a.id, a.title, a.status, p.day_date, d.day_date, f.age, f.postingid "
        "FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid) "
        "JOIN dt_date_advert p ON p.dateadvertid = a.dateadvertid LEFT JOIN dt_date d ON d.dateid = f.dateid",
        lambda wh: wa.join_snowflake(wh).drop("applicantid")),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_loaded_table_matches_sql(spark, data_dir, scale, name):
    source = os.path.join(data_dir, scale)
    if not os.path.isdir(source):
        pytest.skip("no tables")
    wh = warehouse.current_warehouse(spark, source)
    sql, build = CASES[name]
    got = rows_of_spark(build(wh))
    want = rows_of_duck(duck(source), with_warehouse_tables(sql))
    if got != want:
        pytest.fail(diff(got, want), pytrace=False)


def test_partitioned_export(spark, data_dir, tmp_path):
    wh = warehouse.current_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    out = {(r.year, r.month): r.rows for r in wa.export_partitioned_fact(wh, str(tmp_path / "fact")).collect()}
    fact = wh.table("ft_applicants")
    assert sum(out.values()) == fact.count()
    assert out[(0, 0)] == fact.where("dateid = 0").count()
    back = spark.read.parquet(str(tmp_path / "fact"))
    assert set(fact.columns) <= set(back.columns)
