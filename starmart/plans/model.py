"""Job-board model: company and advert dimensions, staged applications, fact rows.

Builders are pure DataFrame -> DataFrame functions; the loads in
:mod:`starmart.plans.warehouse` add surrogate keys and write the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_text_to_date, in_calendar
from starmart.functions.keys import NO_DATA, natural_key
from starmart.functions.text import join_list
from starmart.operators.lookup import BROADCAST_ROW_LIMIT, join_dimension


def _filled(c: str):
    return F.coalesce(F.col(c), F.lit(NO_DATA))


def company_rows(postings: DataFrame) -> DataFrame:
    """Distinct filled (company, city, sector) spellings with their checksum.

    Null parts become ``no_data`` before deduplication, so an all-null
    posting still yields a company. Spellings are kept as they are: case
    and spacing variants are separate rows that may share one checksum.
    Columns: firmidcrc32 (text), city, company, sector.
    """
    filled = postings.select(
        _filled("company").alias("company"), _filled("city").alias("city"),
        _filled("sector").alias("sector"),
    ).distinct()
    return filled.select(
        natural_key("company", "city", "sector").cast("string").alias("firmidcrc32"),
        "city", "company", "sector",
    )


def advert_versions(postings: DataFrame) -> DataFrame:
    """Distinct advert tuples of postings with an advert id, before any fill.

    Columns: publication_text, publication_date, id, activedays (bigint),
    applyurl, status, benefits (joined by '|'), title.
    """
    rows = postings.where(F.col("adverts.id").isNotNull()).select(
        F.col("adverts.publicationDateTime").alias("publicationdatetime"),
        F.col("adverts.id").alias("id"),
        F.col("adverts.activeDays").alias("activedays"),
        F.col("adverts.applyUrl").alias("applyurl"),
        F.col("adverts.status").alias("status"),
        join_list("benefits").alias("benefits"),
        F.col("title"),
    ).distinct()
    return rows


def shape_adverts(versions: DataFrame, calendar_advert: DataFrame,
                  calendar_key: str = "dateadvertid") -> DataFrame:
    """Resolve the publication day's calendar key and apply the text fills.

    Adverts whose publication text has no day in the calendar are dropped.
    Afterwards null texts become ``no_data``; ``activedays`` becomes decimal
    text and stays null when null.
    """
    day = epoch_text_to_date("publicationdatetime")
    keyed = versions.withColumn("_day", day.cast("string")).where(in_calendar(day))
    # The calendar is fixed in size (11,324 days), so broadcasting it is bounded.
    cal = F.broadcast(calendar_advert.select(F.col(calendar_key), F.col("day_date").alias("_day")))
    joined = keyed.join(cal, "_day")
    return joined.select(
        F.col(calendar_key),
        _filled("publicationdatetime").alias("publicationdatetime"),
        F.col("id"),
        F.col("activedays").cast("string").alias("activedays"),
        _filled("applyurl").alias("applyurl"),
        _filled("status").alias("status"),
        _filled("benefits").alias("benefits"),
        _filled("title").alias("title"),
    )


def applications_by_posting(postings: DataFrame) -> DataFrame:
    """Postings that have applications, with their context filled and their applications as they came.

    The checksum is computed once per posting.
    """
    return postings.where(F.size("applicants") > 0).select(
        natural_key("company", "city", "sector").alias("firmidcrc32"),
        _filled("company").alias("company"), _filled("city").alias("city"),
        _filled("sector").alias("sector"),
        F.coalesce(F.col("adverts.id"), F.lit(NO_DATA)).alias("advert_id"),
        _filled("id").alias("postingid"),
        "applicants",
    )


def _application(a: str, skills: Column) -> dict:
    """Values of the application in column ``a``, with defaults, by their names in the order of the staged table."""
    return {
        "applicationdate": F.coalesce(F.col(f"{a}.applicationDate"), F.lit(NO_DATA)),
        "application_day": F.coalesce(epoch_text_to_date(f"{a}.applicationDate").cast("string"), F.lit(NO_DATA)),
        "age": F.coalesce(F.col(f"{a}.age"), F.lit(0)),
        "postingid": F.col("postingid"),
        "firstname": F.coalesce(F.col(f"{a}.firstName"), F.lit(NO_DATA)),
        "lastname": F.coalesce(F.col(f"{a}.lastName"), F.lit(NO_DATA)),
        "skills": F.coalesce(skills, F.lit(NO_DATA)),
    }


def stage_applications(postings: DataFrame) -> DataFrame:
    """One flat row per application with posting context and defaults.

    Null or empty applicant lists give no row; a null element gives one row of
    defaults. Every null text becomes ``no_data`` (including an application
    day that does not parse) and a null age becomes 0.
    """
    context = ["firmidcrc32", "company", "city", "sector", "advert_id"]
    rows = applications_by_posting(postings).select(*context, "postingid", F.explode("applicants").alias("_a"))
    return rows.select(*context, *[c.alias(name) for name, c in _application("_a", join_list("_a.skills")).items()])


FACT_VALUE_COLUMNS = ["applicationdate", "age", "postingid", "firstname", "lastname", "skills"]


def _lookups(advert_map: DataFrame, company_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (advert_map.select("advertid", F.col("id").alias("_advert_id")),
            company_map.select("companyid", F.col("firmidcrc32").try_cast("bigint").alias("_crc")))


def _with_day(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``dateid``, the calendar key of ``application_day``, or 0."""
    # The calendar is fixed in size (11,324 days), so broadcasting it is bounded.
    cal = F.broadcast(calendar.select("dateid", F.col("day_date").alias("_day")))
    return rows.join(cal, rows["application_day"] == cal["_day"], "left").withColumn(
        "dateid", F.coalesce("dateid", F.lit(0)))


def fact_rows(staged: DataFrame, advert_map: DataFrame, company_map: DataFrame,
              calendar: DataFrame, advert_rows: int | None = None,
              company_rows_count: int | None = None, broadcast_limit: int | None = None) -> DataFrame:
    """Resolve advert (inner), company (inner) and day (left, default 0) keys.

    ``advert_map`` is (advertid, id) and ``company_map`` (companyid,
    firmidcrc32) as read back from the written dimensions. A staged row
    with no advert or no company match is dropped; several matches repeat
    it. Output columns: companyid, advertid, dateid and the staged values.
    """
    limit = BROADCAST_ROW_LIMIT if broadcast_limit is None else broadcast_limit
    adverts, companies = _lookups(advert_map, company_map)
    j = join_dimension(staged, adverts, "advert_id", "_advert_id", "inner", advert_rows, limit)
    j = join_dimension(j, companies, "firmidcrc32", "_crc", "inner", company_rows_count, limit)
    return _with_day(j, calendar).select("companyid", "advertid", "dateid", *FACT_VALUE_COLUMNS)


_APPLICATION_FIELDS = ["age", "applicationDate", "firstName", "lastName", "skills"]


def fact_postings(postings: DataFrame, advert_map: DataFrame, company_map: DataFrame, advert_rows: int | None = None,
                  company_rows_count: int | None = None, broadcast_limit: int | None = None) -> DataFrame:
    """The rows of :func:`fact_rows` while they are still together: one row per posting and matching advert.

    A posting's applications share its advert and companies, so they are looked up, moved and
    stored once for all of them. Each field of the applications is one list, which takes less
    room than a list of records. ``n_rows`` is the number of fact rows that :func:`unfold` makes.
    """
    limit = BROADCAST_ROW_LIMIT if broadcast_limit is None else broadcast_limit
    adverts, companies = _lookups(advert_map, company_map)
    firms = companies.where(F.col("_crc").isNotNull()).groupBy("_crc").agg(
        F.sort_array(F.collect_list("companyid")).alias("companyids"))
    rows = applications_by_posting(postings).select(
        "firmidcrc32", "advert_id", "postingid", *[F.col(f"applicants.{c}").alias(c) for c in _APPLICATION_FIELDS[:-1]],
        F.transform("applicants.skills", lambda names: join_list(names)).alias("skills"))
    j = join_dimension(rows, adverts, "advert_id", "_advert_id", "inner", advert_rows, limit)
    j = join_dimension(j, firms, "firmidcrc32", "_crc", "inner", company_rows_count, limit)
    n_rows = F.size("companyids").cast("bigint") * F.size("age")
    return j.select("advertid", "postingid", "companyids", *_APPLICATION_FIELDS, n_rows.alias("n_rows"))


def unfold(keyed: DataFrame, key: str, calendar: DataFrame) -> DataFrame:
    """Fact rows of :func:`fact_postings`, whose column ``key`` holds the first of ``n_rows`` keys of each row."""
    rows = keyed.select(key, "companyids", "advertid", "postingid",
                        F.posexplode(F.arrays_zip(*_APPLICATION_FIELDS)).alias("_place", "_a"))
    rows = rows.select((F.col(key) + F.col("_place") * F.size("companyids")).alias(key), "companyids", "advertid",
                       *[c.alias(name) for name, c in _application("_a", F.col("_a.skills")).items()])
    rows = rows.select("*", F.posexplode("companyids").alias("_firm", "companyid")).withColumn(
        key, F.col(key) + F.col("_firm"))
    return _with_day(rows, calendar).select(key, "companyid", "advertid", "dateid", *FACT_VALUE_COLUMNS)
