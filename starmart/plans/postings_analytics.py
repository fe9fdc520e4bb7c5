"""Analytics straight over the posting records (no warehouse keys needed).

Lists are normalised element-wise with higher-order functions, so every
step stays a JVM expression. Groupings that can be hot (a popular skill, a
company holding a large share of postings) only use aggregates with a
partial (map-side) phase: counts, distinct counts, HyperLogLog and quantile
sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, epoch_text_to_date, in_calendar
from starmart.functions.keys import NO_DATA, natural_key, natural_key_text
from starmart.functions.text import (
    ascii_alnum_lower,
    collapse_spaces_lower,
    join_list,
    normalize_token,
)
from starmart.sources.tables import read_source


def _postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "postings")


def normalized_set(c) -> F.Column:
    """Distinct trimmed, lower-cased, non-empty elements of a string list."""
    cleaned = F.transform(c, lambda x: normalize_token(x))
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != "")))


def applicant_elements(postings: DataFrame) -> DataFrame:
    """Non-null applicant elements with their posting's advert id and company fields."""
    return postings.select(
        F.col("adverts.id").alias("advert_id"), "company", "city", "sector", "id",
        F.explode("applicants").alias("a"),
    ).where(F.col("a").isNotNull())


def skills_demand(postings: DataFrame) -> DataFrame:
    """Per normalised skill: applications listing it and distinct adverts among them."""
    s = applicant_elements(postings).select(
        "advert_id", F.explode(normalized_set(F.col("a.skills"))).alias("skill"))
    return s.groupBy("skill").agg(
        F.count(F.lit(1)).alias("applications"), F.count_distinct("advert_id").alias("adverts"))


def benefits_frequency(postings: DataFrame) -> DataFrame:
    """Per normalised benefit: postings offering it and their share of postings with any benefit."""
    sets = postings.select(normalized_set(F.col("benefits")).alias("b"))
    with_any = sets.where(F.size("b") > 0)
    total = with_any.agg(F.count(F.lit(1))).scalar()
    per = with_any.select(F.explode("b").alias("benefit")).groupBy("benefit").agg(
        F.count(F.lit(1)).alias("postings"))
    return per.select("benefit", "postings", (F.col("postings") / total).alias("share"))


def skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Per unordered pair of different skills: applicants listing both."""
    sets = applicant_elements(postings).select(F.array_sort(normalized_set(F.col("a.skills"))).alias("s"))
    sets = sets.where(F.size("s") > 1)
    first = sets.select("s", F.posexplode("s").alias("at", "skill_a"))
    pairs = first.select("skill_a", F.explode(F.slice("s", F.col("at") + 2, F.size("s"))).alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("applicants"))


def _variants(df: DataFrame, raw: str, norm, norm_name: str, list_name: str, min_variants: int
              ) -> DataFrame:
    per_spelling = df.where(F.col(raw).isNotNull()).groupBy(
        norm.alias(norm_name), F.col(raw).alias("_raw")).agg(F.count(F.lit(1)).alias("_n"))
    g = per_spelling.groupBy(norm_name).agg(
        F.array_sort(F.collect_list("_raw")).alias(list_name), F.sum("_n").alias("postings"))
    return g.where(F.size(list_name) >= min_variants)


def title_variants(postings: DataFrame) -> DataFrame:
    """Titles grouped by case- and spacing-insensitive form, with their raw spellings."""
    return _variants(postings, "title", collapse_spaces_lower(F.col("title")),
                     "normalized_title", "variants", 1)


def company_spelling_variants(postings: DataFrame) -> DataFrame:
    """Company names sharing letters and digits, with two or more raw spellings."""
    return _variants(postings, "company", ascii_alnum_lower(F.col("company")),
                     "normalized_name", "spellings", 2)


def repeated_postings(postings: DataFrame) -> DataFrame:
    """Posting ids on two or more rows, with the number of distinct versions."""
    versions = postings.where(F.col("id").isNotNull()).groupBy(*postings.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    g = versions.groupBy("id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return g.where(F.col("rows") >= 2).select("id", F.col("rows").cast("bigint"), "versions")


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Whole-row distinct postings; nested values compared in order, nulls equal."""
    return postings.distinct()


_POSTING_FIELDS = ["id", "company", "city", "sector", "title", "adverts.activeDays",
                   "adverts.applyUrl", "adverts.id", "adverts.publicationDateTime",
                   "adverts.status"]
_APPLICANT_FIELDS = ["age", "applicationDate", "firstName", "lastName"]


def _field_rows(df: DataFrame, fields: list[str], prefix: str, source: str) -> DataFrame:
    """Long form (field, text, is_text) of scalar fields; stack keeps the scan single-pass."""
    types = dict(df.select(*[F.col(f"{source}{f}").alias(f) for f in fields]).dtypes)
    entries = []
    for f in fields:
        col = F.col(f"{source}{f}")
        is_text = types[f] == "string"
        entries.append(F.struct(
            F.lit(prefix + f).alias("field"), col.cast("string").alias("value"),
            F.lit(is_text).alias("is_text")))
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_column_stats(postings: DataFrame) -> DataFrame:
    """Values, nulls, distinct values and text lengths of every scalar posting field."""
    top = _field_rows(postings, _POSTING_FIELDS, "", "")
    elems = postings.select(F.explode("applicants").alias("a"))
    apps = _field_rows(elems, _APPLICANT_FIELDS, "applicants.", "a.")
    long = top.unionByName(apps)
    length = F.when(F.col("is_text"), F.length("value"))
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def approx_distinct_applicants(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (first, last) name pairs per company."""
    e = applicant_elements(postings).where(
        F.col("a.firstName").isNotNull() & F.col("a.lastName").isNotNull())
    return e.groupBy(F.coalesce("company", F.lit(NO_DATA)).alias("company")).agg(
        F.count(F.lit(1)).alias("elements"),
        F.approx_count_distinct(F.struct("a.firstName", "a.lastName"), rsd)
        .cast("double").alias("approx_applicants"),
    )


def approx_age_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive ages per sector."""
    e = applicant_elements(postings).where(F.col("a.age") > 0)
    q = F.percentile_approx("a.age", [0.5, 0.9], accuracy)
    g = e.groupBy(F.coalesce("sector", F.lit(NO_DATA)).alias("sector")).agg(
        F.count(F.lit(1)).alias("applications"), q.alias("_q"))
    return g.select("sector", "applications", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


def repeat_applicants(postings: DataFrame, k: int = 20) -> DataFrame:
    """The k name pairs that applied to the most distinct adverts."""
    e = applicant_elements(postings).where(
        F.col("a.firstName").isNotNull() & F.col("a.lastName").isNotNull())
    g = e.groupBy(F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name")
                  ).agg(F.count_distinct("advert_id").alias("adverts"),
                        F.count(F.lit(1)).alias("applications"))
    order = [F.col("adverts").desc(), F.col("applications").desc(), F.col("first_name").asc(),
             F.col("last_name").asc()]
    top = g.orderBy(*order).limit(k)
    # The window runs over the k rows kept by the top-k, not over the data.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "first_name", "last_name", "adverts", "applications")


def advert_first_last_application(postings: DataFrame) -> DataFrame:
    """Per advert id: applications, dated ones, and first and last application day."""
    e = applicant_elements(postings).where(F.col("advert_id").isNotNull())
    e = e.select("advert_id", epoch_text_to_date("a.applicationDate").alias("d"))
    g = e.groupBy("advert_id").agg(
        F.count(F.lit(1)).alias("applications"), F.count("d").alias("dated"),
        F.min("d").alias("first"), F.max("d").alias("last"))
    return g.select("advert_id", "applications", "dated",
                    F.col("first").cast("string").alias("first_day"),
                    F.col("last").cast("string").alias("last_day"),
                    F.datediff("last", "first").alias("span_days"))


def epoch_texts(postings: DataFrame) -> DataFrame:
    """Every distinct publication or application epoch text with its day."""
    pubs = postings.select(F.col("adverts.publicationDateTime").alias("epoch_text"))
    apps = postings.select(F.explode("applicants").alias("a")).where(F.col("a").isNotNull()) \
        .select(F.col("a.applicationDate").alias("epoch_text"))
    texts = pubs.unionByName(apps).distinct()
    day = epoch_text_to_date("epoch_text")
    return texts.select("epoch_text", day.cast("string").alias("day"),
                        in_calendar(day, CALENDAR_START, CALENDAR_END).alias("in_calendar"))


def company_natural_keys(postings: DataFrame) -> DataFrame:
    """Distinct raw (company, city, sector) triples with normalised text and checksum."""
    t = postings.select("company", "city", "sector").distinct()
    return t.select("company", "city", "sector",
                    natural_key_text("company", "city", "sector").alias("normalized"),
                    natural_key("company", "city", "sector").alias("firmidcrc32"))


def flatten_adverts(postings: DataFrame) -> DataFrame:
    """The advert struct lifted to columns beside the posting id, benefits joined."""
    return postings.select(
        F.col("id").alias("postingid"), F.col("adverts.id").alias("advert_id"),
        F.col("adverts.activeDays").alias("active_days"),
        F.col("adverts.applyUrl").alias("apply_url"),
        F.col("adverts.publicationDateTime").alias("publication_text"),
        F.col("adverts.status").alias("status"), join_list("benefits").alias("benefits"))


def explode_applicants(postings: DataFrame) -> DataFrame:
    """One row per applicants element with the posting id, advert id and 1-based position."""
    e = postings.select(F.col("id").alias("postingid"), F.col("adverts.id").alias("advert_id"),
                        F.posexplode("applicants").alias("pos", "a"))
    return e.select(
        "postingid", "advert_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.age").alias("age"), F.col("a.applicationDate").alias("application_text"),
        F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
        F.col("a.skills").alias("skills"))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def skills_demand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised skill: applications listing it and distinct adverts among them."""
    return skills_demand(_postings(spark, source_dir))


def benefits_frequency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised benefit: postings offering it and their share of postings with any benefit."""
    return benefits_frequency(_postings(spark, source_dir))


def skill_cooccurrence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per unordered pair of different skills: applicants listing both."""
    return skill_cooccurrence(_postings(spark, source_dir))


def title_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles grouped by case- and spacing-insensitive form, with their raw spellings."""
    return title_variants(_postings(spark, source_dir))


def company_spelling_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names sharing letters and digits, with two or more raw spellings."""
    return company_spelling_variants(_postings(spark, source_dir))


def repeated_postings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting ids on two or more rows, with the number of distinct versions."""
    return repeated_postings(_postings(spark, source_dir))


def distinct_postings_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row distinct postings; nested values compared in order, nulls equal."""
    return distinct_postings(_postings(spark, source_dir))


def profile_column_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values, nulls, distinct values and text lengths of every scalar posting field."""
    return profile_column_stats(_postings(spark, source_dir))


def approx_distinct_applicants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct (first, last) name pairs per company."""
    return approx_distinct_applicants(_postings(spark, source_dir))


def approx_age_quantiles_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive ages per sector."""
    return approx_age_quantiles(_postings(spark, source_dir))


def repeat_applicants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k name pairs that applied to the most distinct adverts."""
    return repeat_applicants(_postings(spark, source_dir))


def advert_first_last_application_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per advert id: applications, dated ones, and first and last application day."""
    return advert_first_last_application(_postings(spark, source_dir))


def epoch_text_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct publication or application epoch text with its day."""
    return epoch_texts(_postings(spark, source_dir))


def company_natural_keys_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw (company, city, sector) triples with normalised text and checksum."""
    return company_natural_keys(_postings(spark, source_dir))


def flatten_adverts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The advert struct lifted to columns beside the posting id, benefits joined."""
    return flatten_adverts(_postings(spark, source_dir))


def explode_applicants_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per applicants element with the posting id, advert id and 1-based position."""
    return explode_applicants(_postings(spark, source_dir))


def top_skills_per_sector(postings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` skills listed by the most applications in each posting sector."""
    s = applicant_elements(postings).select(
        F.coalesce("sector", F.lit(NO_DATA)).alias("sector"),
        F.explode(normalized_set(F.col("a.skills"))).alias("skill"))
    g = s.groupBy("sector", "skill").agg(F.count(F.lit(1)).alias("applications"))
    # One row per (sector, skill): the window holds a sector's distinct skills.
    w = Window.partitionBy("sector").orderBy(F.col("applications").desc(), F.col("skill").asc())
    return g.select("sector", F.row_number().over(w).alias("rank"), "skill", "applications") \
        .where(F.col("rank") <= k)


def top_skills_per_sector_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` skills listed by the most applications in each posting sector."""
    return top_skills_per_sector(_postings(spark, source_dir))
