"""Analytics over the written warehouse (star joins on surrogate keys).

Dimensions are small next to the fact and the calendars are fixed in size,
so joins keep the fact on the streaming side. Rankings and running totals
run over pre-aggregated rows whose count is bounded (titles per sector,
days per company, months per company), never over raw fact rows in one
task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_token
from starmart.operators.lookup import maybe_broadcast
from starmart.plans.reports import fact_counts
from starmart.plans.warehouse import Warehouse, current_warehouse
from starmart.sources.tables import MAX_RECORDS_PER_FILE
from starmart import workspace

# The last day that dates in four-digit years can name, less one for the day after.
LAST_DAY = _dt.date(9999, 12, 30)


def _pairs(wh: Warehouse, company_cols: list[str], advert_cols: list[str], *extra: str,
           where=None) -> DataFrame:
    """Fact row counts ``n`` per (company, advert, extra keys), joined to the dimension columns."""
    c = fact_counts(wh, "companyid", "advertid", *extra, where=where)
    j = c.join(wh.table("dt_company").select("companyid", *company_cols), "companyid")
    return j.join(wh.table("dt_advert").select("advertid", *advert_cols), "advertid")


def top_titles_per_sector(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k job titles with the most applications in each company sector (ties by title)."""
    g = _pairs(wh, ["sector"], ["title"]).groupBy("sector", "title").agg(F.sum("n").alias("applications"))
    # One row per (sector, title): the window holds a sector's titles, not its fact rows.
    w = Window.partitionBy("sector").orderBy(F.col("applications").desc(), F.col("title").asc())
    return g.select("sector", F.row_number().over(w).alias("rank"), "title", "applications") \
        .where(F.col("rank") <= k)


def applications_monthly_rollup(wh: Warehouse) -> DataFrame:
    """Applications by sector, year and month with subtotals per sector-year, per sector and overall."""
    c = fact_counts(wh, "companyid", "dateid")
    j = c.join(wh.table("dt_company").select("companyid", "sector"), "companyid") \
        .join(F.broadcast(wh.table("dt_date").select("dateid", "year", "month")), "dateid")
    g = j.rollup("sector", "year", "month").agg(
        F.sum("n").alias("applications"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
             .when(F.col("_gid") == 3, "sector").otherwise("all"))
    return g.select(level.alias("level"), "sector", "year", "month", "applications")


def sector_status_pivot(wh: Warehouse) -> DataFrame:
    """Applications per sector split by the advert's normalised status: active, inactive, other."""
    j = _pairs(wh, ["sector"], ["status"])
    s = normalize_token(F.col("status"))
    bucket = F.when(s == "active", "active").when(s == "inactive", "inactive").otherwise("other")
    p = j.withColumn("_bucket", bucket).groupBy("sector").pivot(
        "_bucket", ["active", "inactive", "other"]).agg(F.sum("n"))
    p = p.fillna(0, ["active", "inactive", "other"])
    return p.select("sector", *[F.col(c).cast("bigint").alias(c) for c in ("active", "inactive", "other")],
                    (F.col("active") + F.col("inactive") + F.col("other")).cast("bigint").alias("total"))


def _dated_pairs(wh: Warehouse, company_cols: list[str], advert_cols: list[str]) -> DataFrame:
    """Counts per (company, advert, application day) for known days, with both days as dates."""
    j = _pairs(wh, company_cols, ["dateadvertid", *advert_cols], "dateid", where=F.col("dateid") != 0)
    j = j.join(F.broadcast(wh.table("dt_date").select("dateid", F.col("day_date").alias("_app"))), "dateid") \
        .join(F.broadcast(wh.table("dt_date_advert").select(
            "dateadvertid", F.col("day_date").alias("_pub"))), "dateadvertid")
    return j.withColumn("app_day", F.to_date("_app")).withColumn("pub_day", F.to_date("_pub"))


def time_to_apply_stats(wh: Warehouse) -> DataFrame:
    """Days from publication to application per sector: count, min, max, mean and early ones."""
    j = _dated_pairs(wh, ["sector"], [])
    d = F.datediff("app_day", "pub_day")
    g = j.select("sector", "n", d.alias("days")).groupBy("sector").agg(
        F.sum("n").alias("applications"), F.min("days").alias("min_days"),
        F.max("days").alias("max_days"), F.sum(F.col("days") * F.col("n")).alias("_sum"),
        F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("early"))
    return g.select("sector", "applications", "min_days", "max_days",
                    (F.col("_sum") / F.col("applications")).alias("avg_days"), "early")


def applications_outside_active_window(wh: Warehouse) -> DataFrame:
    """Per company, applications before publication or after the advert's active period."""
    j = _dated_pairs(wh, ["company"], ["activedays"])
    active = F.col("activedays").try_cast("bigint")
    early = F.col("app_day") < F.col("pub_day")
    late = active.isNotNull() & (F.datediff("app_day", "pub_day") > active)
    g = j.groupBy("company").agg(F.sum(F.when(early, F.col("n")).otherwise(0)).alias("early"),
                                 F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"))
    return g.where((F.col("early") + F.col("late")) > 0)


def applicant_age_stats(wh: Warehouse) -> DataFrame:
    """Age profile per sector; the median comes from cumulative counts over distinct ages."""
    c = fact_counts(wh, "companyid", "age", where=F.col("age") > 0)
    per_age = c.join(wh.table("dt_company").select("companyid", "sector"), "companyid") \
        .groupBy("sector", "age").agg(F.sum("n").alias("n"))
    # One row per (sector, distinct age): bounded by the age range.
    w = Window.partitionBy("sector").orderBy("age")
    ranked = per_age.select("sector", "age", "n",
                            F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                            F.sum("n").over(Window.partitionBy("sector")).alias("_total"))
    return ranked.groupBy("sector").agg(
        F.sum("n").alias("applications"), F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        (F.sum(F.col("age") * F.col("n")) / F.sum("n")).alias("avg_age"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("age"))).cast("int").alias("median_age"))


def company_kpis(wh: Warehouse) -> DataFrame:
    """One summary row per company name: places, sectors, adverts, applications, first and last day."""
    f = wh.table("ft_applicants")
    known = F.when(F.col("dateid") != 0, F.col("dateid"))
    c = f.groupBy("companyid", "advertid").agg(
        F.count(F.lit(1)).alias("n"), F.min(known).alias("_first"), F.max(known).alias("_last"))
    j = c.join(wh.table("dt_company").select("companyid", "company", "city", "sector"), "companyid") \
        .join(wh.table("dt_advert").select("advertid", "id"), "advertid")
    g = j.groupBy("company").agg(
        F.count_distinct("city").alias("cities"), F.count_distinct("sector").alias("sectors"),
        F.count_distinct("id").alias("adverts"), F.sum("n").alias("applications"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cal = wh.table("dt_date").select("dateid", "day_date")
    g = g.join(F.broadcast(cal.withColumnRenamed("dateid", "_first").withColumnRenamed("day_date", "first_day")),
               "_first", "left") \
        .join(F.broadcast(cal.withColumnRenamed("dateid", "_last").withColumnRenamed("day_date", "last_day")),
              "_last", "left")
    return g.select("company", "cities", "sectors", "adverts", "applications",
                    (F.col("applications") / F.col("adverts")).alias("per_advert"),
                    "first_day", "last_day")


def advert_popularity_rank(wh: Warehouse) -> DataFrame:
    """Rank adverts by applications within a sector, ties sharing a rank.

    A sector can hold very many adverts, so ranks come from a histogram of
    (sector, applications) -> adverts, whose size is bounded by the distinct
    application counts, instead of a window over every advert of a sector.
    """
    per_advert = _pairs(wh, ["sector"], ["id"]).groupBy("sector", F.col("id").alias("advert_id")).agg(
        F.sum("n").alias("applications"))
    hist = per_advert.groupBy("sector", "applications").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("sector").orderBy(F.col("applications").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("sector")
    ranks = hist.select(
        "sector", "applications",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("_n").over(whole).alias("_sector_n"))
    out = per_advert.join(ranks, ["sector", "applications"])
    pct = F.when(F.col("_sector_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("rank") - 1) / (F.col("_sector_n") - 1))
    return out.select("sector", "advert_id", "applications", "rank", pct.alias("pct"))


def _company_day_counts(wh: Warehouse) -> DataFrame:
    c = fact_counts(wh, "companyid", "dateid")
    return c.join(wh.table("dt_company").select("companyid", "company"), "companyid") \
        .join(F.broadcast(wh.table("dt_date").select("dateid", "day_date", "year", "month")), "dateid")


def daily_applications_running_total(wh: Warehouse) -> DataFrame:
    """Applications per company and day with the company's running total up to that day."""
    g = _company_day_counts(wh).groupBy("company", "day_date").agg(F.sum("n").alias("applications"))
    # At most one row per company and calendar day: the window is bounded by the calendar.
    w = Window.partitionBy("company").orderBy("day_date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("company", "day_date", "applications",
                    F.sum("applications").over(w).alias("running_total"))


def applications_7day_moving_avg(wh: Warehouse, window_days: int = 7) -> DataFrame:
    """Daily applications and the trailing mean, days without applications counting 0.

    Each day's count is spread to the next ``window_days - 1`` days and summed
    per target day, so no window runs over the whole series.
    """
    f = wh.table("ft_applicants").select("dateid").where(F.col("dateid") != 0)
    per_day = f.groupBy("dateid").agg(F.count(F.lit(1)).alias("applications"))
    spread = per_day.select(
        "dateid", "applications", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("_k")
    ).select((F.col("dateid") + F.col("_k")).alias("dateid"), "applications")
    sums = spread.groupBy("dateid").agg(F.sum("applications").alias("_sum"))
    lo = per_day.agg(F.min("dateid")).scalar()
    hi = per_day.agg(F.max("dateid")).scalar()
    days = wh.table("dt_date").select("dateid", "day_date").where(F.col("dateid").between(lo, hi))
    out = days.join(per_day, "dateid", "left").join(sums, "dateid", "left")
    return out.select("day_date", F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
                      (F.coalesce("_sum", F.lit(0)) / window_days).alias("avg_7d"))


def company_month_over_month(wh: Warehouse) -> DataFrame:
    """Applications per company and month with the previous calendar month's count and the change."""
    g = _company_day_counts(wh).groupBy("company", "year", "month").agg(F.sum("n").alias("applications"))
    g = g.withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    prev = g.select("company", (F.col("_m") + 1).alias("_m"), F.col("applications").alias("previous"))
    out = g.join(prev, ["company", "_m"], "left")
    previous = F.coalesce("previous", F.lit(0)).cast("bigint")
    return out.select("company", "year", "month", "applications", previous.alias("previous"),
                      (F.col("applications") - previous).alias("change"))


def join_snowflake(wh: Warehouse) -> DataFrame:
    """One wide row per application with company, advert and both calendar roles (unknown day kept)."""
    f = wh.table("ft_applicants").select("applicantid", "companyid", "advertid", "dateid", "age",
                                         "postingid")
    companies = wh.table("dt_company").select("companyid", "company", "city", "sector")
    adverts = wh.table("dt_advert").select("advertid", F.col("id").alias("advert_id"), "title", "status",
                                           "dateadvertid")
    j = f.join(maybe_broadcast(companies, companies.count()), "companyid") \
        .join(maybe_broadcast(adverts, adverts.count()), "advertid") \
        .join(F.broadcast(wh.table("dt_date_advert").select(
            "dateadvertid", F.col("day_date").alias("publication_day"))), "dateadvertid") \
        .join(F.broadcast(wh.table("dt_date").select(
            "dateid", F.col("day_date").alias("application_day"))), "dateid", "left")
    return j.select("applicantid", "company", "city", "sector", "advert_id", "title", "status",
                    "publication_day", "application_day", "age", "postingid")


def active_adverts_per_day(wh: Warehouse) -> DataFrame:
    """Distinct advert ids open on each day (publication day plus active days).

    Versions of one id are merged into disjoint intervals (gaps and islands
    per id), each interval adds +1 on its first day and -1 after its last,
    and a running sum over the distinct event days gives the open count.
    Work grows with the number of adverts, not with their active days.
    """
    a = wh.table("dt_advert").select("id", "dateadvertid", F.col("activedays").try_cast("bigint").alias("n")) \
        .where(F.col("n") >= 1)
    a = a.join(F.broadcast(wh.table("dt_date_advert").select("dateadvertid", "day_date")), "dateadvertid")
    # Distinct intervals first: copies of one advert collapse map-side, and an id's
    # window then holds at most one row per (publication day, length) pair.
    # An advert open for longer than dates reach is open to the last of them.
    left = F.datediff(F.lit(LAST_DAY), F.to_date("day_date"))
    iv = a.select("id", F.to_date("day_date").alias("s"), F.date_add(
        F.to_date("day_date"), F.least(F.col("n") - 1, left).cast("int")).alias("e")).distinct()
    per_id = Window.partitionBy("id").orderBy("s", "e")
    prev_end = F.max("e").over(per_id.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("_new", F.when(
        prev_end.isNull() | (F.col("s") > F.date_add(prev_end, 1)), 1).otherwise(0))
    iv = iv.withColumn("_island", F.sum("_new").over(per_id.rowsBetween(Window.unboundedPreceding, 0)))
    merged = iv.groupBy("id", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    events = merged.select(F.col("s").alias("d"), F.lit(1).alias("delta")).unionByName(
        merged.select(F.date_add("e", 1).alias("d"), F.lit(-1).alias("delta")))
    per_day = events.groupBy("d").agg(F.sum("delta").alias("delta"))
    # One row per distinct event day: bounded by the span of the calendar and active days.
    w = Window.orderBy("d")
    seg = per_day.select("d", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open"),
                         F.lead("d").over(w).alias("next"))
    seg = seg.where((F.col("open") > 0) & F.col("next").isNotNull())
    days = seg.select(F.explode(F.sequence("d", F.date_sub("next", 1))).alias("day"), "open")
    return days.select(F.col("day").cast("string").alias("day_date"), F.col("open").cast("bigint").alias("adverts"))


def export_partitioned_fact(wh: Warehouse, target: str) -> DataFrame:
    """Write the fact into year/month folders (unknown days under 0/0); rows per partition written.

    Only the partitions present in this write are replaced, and only these are read back.
    Spark gathers a month's rows into few files and splits months that are too large for one task.
    """
    f = wh.table("ft_applicants")
    j = f.join(F.broadcast(wh.table("dt_date").select("dateid", "year", "month")), "dateid", "left")
    out = j.select(*f.columns, F.coalesce("year", F.lit(0)).alias("year"),
                   F.coalesce("month", F.lit(0)).alias("month"))
    written = out.select("year", "month").distinct()
    (out.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "zstd")
     .partitionBy("year", "month").parquet(target))
    back = wh.spark.read.parquet(target).join(F.broadcast(written), ["year", "month"], "left_semi")
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def applications_forecast(wh: Warehouse, horizon_days: int = 28, half_life_weeks: float = 13.0,
                          cutoff: int | None = None) -> DataFrame:
    """Daily applications per sector for the days after the last application day.

    Seasonal forecast: each future day gets the sector's weighted mean count on
    the same weekday over the whole history (days without applications counting
    0). A week weighs half as much as one ``half_life_weeks`` later. ``cutoff``
    (a calendar key) ends the history, e.g. to score the forecast on held-out days.
    """
    known = F.col("dateid") != 0
    if cutoff is not None:
        known = known & (F.col("dateid") <= cutoff)
    c = fact_counts(wh, "companyid", "dateid", where=known)
    j = c.join(wh.table("dt_company").select("companyid", "sector"), "companyid")
    first, last = c.agg(F.min("dateid"), F.lit(cutoff) if cutoff is not None else F.max("dateid")).first()
    if first is None:
        return wh.spark.createDataFrame([], "sector string, day_date string, forecast double")

    weeks_ago = F.floor((F.lit(last) - F.col("dateid")) / 7)
    total = sum(0.5 ** (w / half_life_weeks) for w in range((last - first) // 7 + 1))
    recent = j.groupBy("sector", F.pmod(F.col("dateid"), F.lit(7)).alias("_dow")).agg(
        F.sum(F.col("n") * F.pow(F.lit(0.5), weeks_ago / half_life_weeks)).alias("_n"))
    sectors = j.select("sector").distinct()
    future = sectors.select("sector", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon_days))).alias("_d"))
    future = future.withColumn("_dow", F.pmod(F.col("_d"), F.lit(7)))
    out = future.join(recent, ["sector", "_dow"], "left")
    start = _dt.date(2000, 1, 1)
    day = F.date_add(F.lit(start), (F.col("_d") - 1).cast("int"))
    return out.select("sector", day.cast("string").alias("day_date"),
                      (F.coalesce("_n", F.lit(0.0)) / total).alias("forecast"))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def top_titles_per_sector_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k job titles with the most applications in each company sector (ties by title)."""
    return top_titles_per_sector(current_warehouse(spark, source_dir))


def applications_monthly_rollup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications by sector, year and month with subtotals per sector-year, per sector and overall."""
    return applications_monthly_rollup(current_warehouse(spark, source_dir))


def sector_status_pivot_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per sector split by the advert's normalised status: active, inactive, other."""
    return sector_status_pivot(current_warehouse(spark, source_dir))


def time_to_apply_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from publication to application per sector: count, min, max, mean and early ones."""
    return time_to_apply_stats(current_warehouse(spark, source_dir))


def applications_outside_active_window_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company, applications before publication or after the advert's active period."""
    return applications_outside_active_window(current_warehouse(spark, source_dir))


def applicant_age_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age profile per sector; the median comes from cumulative counts over distinct ages."""
    return applicant_age_stats(current_warehouse(spark, source_dir))


def company_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per company name: places, sectors, adverts, applications, first and last day."""
    return company_kpis(current_warehouse(spark, source_dir))


def advert_popularity_rank_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank adverts by applications within a sector, ties sharing a rank."""
    return advert_popularity_rank(current_warehouse(spark, source_dir))


def daily_applications_running_total_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per company and day with the company's running total up to that day."""
    return daily_applications_running_total(current_warehouse(spark, source_dir))


def applications_7day_moving_avg_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily applications and the trailing mean, days without applications counting 0."""
    return applications_7day_moving_avg(current_warehouse(spark, source_dir))


def company_month_over_month_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per company and month with the previous calendar month's count and the change."""
    return company_month_over_month(current_warehouse(spark, source_dir))


def join_snowflake_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per application with company, advert and both calendar roles (unknown day kept)."""
    return join_snowflake(current_warehouse(spark, source_dir))


def active_adverts_per_day_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct advert ids open on each day (publication day plus active days)."""
    return active_adverts_per_day(current_warehouse(spark, source_dir))


def export_partitioned_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact into year/month folders (unknown days under 0/0); rows per partition."""
    target = workspace.area(spark, "exports", workspace.source_tag(source_dir), "ft_applicants_by_month")
    return export_partitioned_fact(current_warehouse(spark, source_dir), target)


def applications_forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily applications per sector for the days after the last application day."""
    return applications_forecast(current_warehouse(spark, source_dir))


def adverts_published_monthly(wh: Warehouse) -> DataFrame:
    """Loaded advert rows and distinct advert ids per publication month, with or without applications."""
    a = wh.table("dt_advert").select("id", "dateadvertid").join(
        F.broadcast(wh.table("dt_date_advert").select("dateadvertid", "year", "month")), "dateadvertid")
    return a.groupBy("year", "month").agg(F.count(F.lit(1)).alias("advert_rows"),
                                          F.count_distinct("id").alias("advert_ids"))


_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def applications_by_weekday(wh: Warehouse) -> DataFrame:
    """Applications per weekday of the application day (1 = Monday), unknown days left out."""
    c = fact_counts(wh, "dateid", where=F.col("dateid") != 0)
    d = c.join(F.broadcast(wh.table("dt_date").select("dateid", "day_date")), "dateid")
    iso = ((F.dayofweek(F.to_date("day_date")) + 5) % 7 + 1).alias("weekday")
    g = d.groupBy(iso).agg(F.sum("n").alias("applications"))
    names = F.element_at(F.array(*[F.lit(n) for n in _WEEKDAYS]), F.col("weekday"))
    return g.select(F.col("weekday").cast("int").alias("weekday"), names.alias("day_name"), "applications")


def adverts_published_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded advert rows and distinct advert ids per publication month, with or without applications."""
    return adverts_published_monthly(current_warehouse(spark, source_dir))


def applications_by_weekday_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per weekday of the application day (1 = Monday), unknown days left out."""
    return applications_by_weekday(current_warehouse(spark, source_dir))


def advert_application_histogram(wh: Warehouse) -> DataFrame:
    """How many loaded advert rows received 0, 1, 2, ... applications.

    Adverts without applications are counted too (the reports that reach
    adverts through the fact cannot see them).
    """
    per_advert = fact_counts(wh, "advertid")
    a = wh.table("dt_advert").select("advertid").join(per_advert, "advertid", "left")
    return a.groupBy(F.coalesce("n", F.lit(0)).alias("applications")).agg(
        F.count(F.lit(1)).alias("adverts"))


def city_applications(wh: Warehouse) -> DataFrame:
    """Distinct applications per company city, exactly as stored."""
    j = fact_counts(wh, "companyid").join(wh.table("dt_company").select("companyid", "city"), "companyid")
    return j.groupBy("city").agg(F.sum("n").alias("applications"))


def advert_application_histogram_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many loaded advert rows received 0, 1, 2, ... applications."""
    return advert_application_histogram(current_warehouse(spark, source_dir))


def city_applications_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications per company city, exactly as stored."""
    return city_applications(current_warehouse(spark, source_dir))
