"""The six warehouse reports and their SQL views.

Every fact row has its own applicantid (the load assigns dense unique keys
and ``check_key_uniqueness`` verifies it), so a count of distinct
applications is a count of fact rows. The fact is therefore first
aggregated on the dimension key a report joins on (a partial, map-side
aggregation, so a hot company or advert costs nothing extra), and only those
small aggregates meet the dimensions. Distinct advert counts keep a distinct
aggregation, over the pre-aggregated pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import age_band, zero_pad
from starmart.plans.warehouse import Warehouse, name_tables


def fact_counts(wh: Warehouse, *keys: str, where=None) -> DataFrame:
    """Fact rows per combination of ``keys``, as column ``n``."""
    f = wh.table("ft_applicants")
    if where is not None:
        f = f.where(where)
    return f.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def company_activity(wh: Warehouse) -> DataFrame:
    """Per company name: distinct applications and distinct adverts applied to."""
    pairs = fact_counts(wh, "companyid", "advertid")
    j = (pairs.join(wh.table("dt_company").select("companyid", "company"), "companyid")
         .join(wh.table("dt_advert").select("advertid"), "advertid"))
    return j.groupBy("company").agg(
        F.sum("n").alias("applications"), F.count_distinct("advertid").alias("jobs"))


def _padded_day(year="year", month="month", day="day") -> list:
    return [F.col(year).cast("string").alias("year"), zero_pad(month).alias("month"),
            zero_pad(day).alias("day")]


def daily_applications(wh: Warehouse) -> DataFrame:
    """Distinct applications per application day (unknown days drop out)."""
    j = fact_counts(wh, "dateid").join(wh.table("dt_date").select("dateid", "year", "month", "day"), "dateid")
    return j.select(*_padded_day(), F.col("n").alias("applications"))


def sector_applications(wh: Warehouse) -> DataFrame:
    """Distinct applications per company sector."""
    j = fact_counts(wh, "companyid").join(wh.table("dt_company").select("companyid", "sector"), "companyid")
    return j.groupBy("sector").agg(F.sum("n").alias("applications"))


def age_bands(wh: Warehouse) -> DataFrame:
    """Distinct applications per decade of positive age."""
    g = wh.table("ft_applicants").where(F.col("age") > 0).groupBy(
        F.floor(F.col("age") / 10).alias("_band")).agg(F.count(F.lit(1)).alias("applications"))
    return g.select(age_band(F.col("_band") * 10).alias("age_range"), "applications")


def title_applications(wh: Warehouse) -> DataFrame:
    """Distinct applications per job title."""
    j = fact_counts(wh, "advertid").join(wh.table("dt_advert").select("advertid", "title"), "advertid")
    return j.groupBy(F.col("title").alias("job")).agg(F.sum("n").alias("applications"))


def company_daily_jobs(wh: Warehouse) -> DataFrame:
    """Distinct adverts with applications per company name and publication day."""
    pairs = wh.table("ft_applicants").select("companyid", "advertid").distinct()
    j = (pairs.join(wh.table("dt_company").select("companyid", "company"), "companyid")
         .join(wh.table("dt_advert").select("advertid", "dateadvertid"), "advertid")
         .join(F.broadcast(wh.table("dt_date_advert").select("dateadvertid", "year", "month", "day")),
               "dateadvertid"))
    g = j.groupBy("company", "year", "month", "day").agg(
        F.count_distinct("advertid").alias("jobs_posted"))
    return g.select("company", *_padded_day(), "jobs_posted")


REPORTS = {
    "vw_report_1": company_activity,
    "vw_report_2": daily_applications,
    "vw_report_3": sector_applications,
    "vw_report_4": age_bands,
    "vw_report_5": title_applications,
    "vw_report_6": company_daily_jobs,
}


# The reports as SQL over names that always stand for the latest load's tables.
VIEWS = {
    "vw_report_1": """
        SELECT company, sum(n) AS applications, count(DISTINCT advertid) AS jobs
        FROM (SELECT companyid, advertid, count(*) AS n FROM current_ft_applicants GROUP BY companyid, advertid)
        JOIN current_dt_company USING (companyid) LEFT SEMI JOIN current_dt_advert USING (advertid)
        GROUP BY company""",
    "vw_report_2": """
        SELECT string(year) AS year, lpad(month, 2, '0') AS month, lpad(day, 2, '0') AS day, applications
        FROM (SELECT dateid, count(*) AS applications FROM current_ft_applicants GROUP BY dateid)
        JOIN current_dt_date USING (dateid)""",
    "vw_report_3": """
        SELECT sector, sum(n) AS applications
        FROM (SELECT companyid, count(*) AS n FROM current_ft_applicants GROUP BY companyid)
        JOIN current_dt_company USING (companyid) GROUP BY sector""",
    "vw_report_4": """
        SELECT CASE WHEN band = 1 THEN '18 - 19' ELSE concat(band * 10, ' - ', band, '9') END AS age_range, applications
        FROM (SELECT age div 10 AS band, count(*) AS applications FROM current_ft_applicants WHERE age > 0 GROUP BY band)""",
    "vw_report_5": """
        SELECT title AS job, sum(n) AS applications
        FROM (SELECT advertid, count(*) AS n FROM current_ft_applicants GROUP BY advertid)
        JOIN current_dt_advert USING (advertid) GROUP BY title""",
    "vw_report_6": """
        SELECT company, string(year) AS year, lpad(month, 2, '0') AS month, lpad(day, 2, '0') AS day,
               count(DISTINCT advertid) AS jobs_posted
        FROM (SELECT DISTINCT companyid, advertid FROM current_ft_applicants)
        JOIN current_dt_company USING (companyid)
        JOIN (SELECT advertid, dateadvertid FROM current_dt_advert) USING (advertid)
        JOIN current_dt_date_advert USING (dateadvertid)
        GROUP BY company, year, month, day""",
}


def register_views(wh: Warehouse) -> list[str]:
    """Publish the six reports as temporary views, replacing earlier definitions.

    Views keep their SQL text and resolve the table names when they are queried. Each
    load published in the session points these names at its own tables.
    """
    name_tables(wh)
    for name, query in VIEWS.items():
        wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return sorted(VIEWS)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each named view, as one small union of counts."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("view_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs (spark, source_dir)

def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    from starmart.plans.warehouse import current_warehouse
    return current_warehouse(spark, source_dir)


def report_company_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company name: distinct applications and distinct adverts applied to."""
    return company_activity(_wh(spark, source_dir))


def report_daily_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications per application day (unknown days drop out)."""
    return daily_applications(_wh(spark, source_dir))


def report_sector_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications per company sector."""
    return sector_applications(_wh(spark, source_dir))


def report_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications per decade of positive age."""
    return age_bands(_wh(spark, source_dir))


def report_title_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications per job title."""
    return title_applications(_wh(spark, source_dir))


def report_company_daily_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct adverts with applications per company name and publication day."""
    return company_daily_jobs(_wh(spark, source_dir))


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register vw_report_1..6 over the current warehouse; row count per view."""
    names = register_views(_wh(spark, source_dir))
    return view_row_counts(spark, names)
