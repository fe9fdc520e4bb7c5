"""Declared schemas: the nested posting record and the five warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

ADVERT_TYPE = T.StructType([
    T.StructField("activeDays", T.LongType()),
    T.StructField("applyUrl", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("publicationDateTime", T.StringType()),
    T.StructField("status", T.StringType()),
])

APPLICANT_TYPE = T.StructType([
    T.StructField("age", T.LongType()),
    T.StructField("applicationDate", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
])

# One job posting as delivered: one advert struct, a list of applications.
POSTING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("benefits", T.ArrayType(T.StringType())),
    T.StructField("adverts", ADVERT_TYPE),
    T.StructField("applicants", T.ArrayType(APPLICANT_TYPE)),
])

POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

# Declared text widths of the warehouse: every string is VARCHAR(4000)
# except dt_advert.activedays, which is VARCHAR(50).
DEFAULT_TEXT_WIDTH = 4000
TEXT_WIDTHS = {("dt_advert", "activedays"): 50}

_CALENDAR_PARTS = [("day_date", "string"), ("day", "int"), ("month", "int"), ("year", "int")]

# Warehouse tables: column name and Spark SQL type, in declared order.
TABLES: dict[str, list[tuple[str, str]]] = {
    "dt_date": [("dateid", "int")] + _CALENDAR_PARTS,
    "dt_date_advert": [("dateadvertid", "int")] + _CALENDAR_PARTS,
    "dt_company": [
        ("companyid", "int"), ("firmidcrc32", "string"), ("city", "string"),
        ("company", "string"), ("sector", "string"),
    ],
    "dt_advert": [
        ("advertid", "int"), ("dateadvertid", "int"), ("publicationdatetime", "string"),
        ("id", "string"), ("activedays", "string"), ("applyurl", "string"),
        ("status", "string"), ("benefits", "string"), ("title", "string"),
    ],
    "ft_applicants": [
        ("applicantid", "int"), ("companyid", "int"), ("advertid", "int"), ("dateid", "int"),
        ("applicationdate", "string"), ("age", "int"), ("postingid", "string"),
        ("firstname", "string"), ("lastname", "string"), ("skills", "string"),
    ],
}

# Load order: dimensions before the fact.
LOAD_ORDER = ["dt_date", "dt_date_advert", "dt_company", "dt_advert", "ft_applicants"]

# Development names used by the trial (sample) load.
DEV_NAMES = {
    "dt_date": "tmp_dates_dt",
    "dt_date_advert": "tmp_dates_advert_dt",
    "dt_company": "tmp_companies_dt",
    "dt_advert": "tmp_adverts_dt",
    "ft_applicants": "tmp_fact_tbl",
}


def table_struct(name: str) -> T.StructType:
    """StructType of a warehouse table."""
    return T.StructType([
        T.StructField(c, T._parse_datatype_string(t)) for c, t in TABLES[name]
    ])


def text_width(table: str, column: str) -> int:
    return TEXT_WIDTHS.get((table, column), DEFAULT_TEXT_WIDTH)
