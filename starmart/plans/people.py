"""Who applies: job searches, distinct people in any period, and names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import workspace
from starmart.functions.dates import epoch_seconds, epoch_text_to_date, in_calendar
from starmart.functions.text import collapse_spaces_lower
from starmart.plans.incremental import IDENTITY, application_identities
from starmart.sources.tables import overwrite_parquet, read_source

PERSON = ["first_name", "last_name"]
SESSION_COLUMNS = [*IDENTITY, "applied_at"]
SESSION_GAP_SECONDS = 7 * 86_400

# Registers of a daily sketch, as a power of two: a standard error of 0.8%, in 16 KB at most.
SKETCH_BITS = 14


def _applicants(postings: DataFrame) -> DataFrame:
    return postings.select(F.explode("applicants").alias("a")).where(F.col("a").isNotNull()).select("a.*")


# ---------------------------------------------------------------- job searches

def applications_with_time(feed: DataFrame) -> DataFrame:
    """Each application of the feed once, if it has a time and a full name, as ``SESSION_COLUMNS``."""
    text = F.col("application_text")
    known = application_identities(feed).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & epoch_text_to_date(text).isNotNull())
    return known.select(*IDENTITY, F.timestamp_seconds(epoch_seconds(text)).alias("applied_at"))


def application_sessions(applications: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each person's applications, grouped where at most ``gap_seconds`` lie between one and the next.

    Sessions are found on the distinct times of a person. The applications themselves are only counted,
    in parts, so a very common name doesn't fill a task with its applications.
    """
    times = applications.select(*PERSON, "applied_at").distinct()
    in_order = Window.partitionBy(*PERSON).orderBy("applied_at")
    pause = F.unix_seconds("applied_at") - F.unix_seconds(F.lag("applied_at").over(in_order))
    begins = F.when(pause.isNull() | (pause > gap_seconds), F.col("applied_at"))
    placed = times.withColumn("_begins", begins).withColumn(
        "started_at", F.last("_begins", ignorenulls=True).over(in_order)).drop("_begins")
    return applications.join(placed, [*PERSON, "applied_at"]).groupBy(*PERSON, "started_at").agg(
        F.max("applied_at").alias("ended_at"), F.count(F.lit(1)).alias("applications"),
        F.count_distinct("advert_id").alias("adverts"))


# ---------------------------------------------------------------- distinct people in any period

def daily_people(postings: DataFrame) -> DataFrame:
    """A sketch of the people who applied on each day (``day``, ``people``), from which any period's number follows."""
    day = epoch_text_to_date("applicationDate")
    named = _applicants(postings).where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull() & in_calendar(day))
    return named.select(day.alias("day"), F.xxhash64("firstName", "lastName").alias("person")).groupBy("day").agg(
        F.hll_sketch_agg("person", F.lit(SKETCH_BITS)).alias("people"))


def people_between(daily: DataFrame, first_day: str, last_day: str) -> float:
    """About how many people applied from one day to another, both included."""
    period = daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return float(period.agg(F.hll_sketch_estimate(F.hll_union_agg("people"))).first()[0] or 0)


def _joined(daily: DataFrame, parts: int, apart: int, days: DataFrame) -> DataFrame:
    """For each of ``days`` the union of ``parts`` sketches, the last on that day and each ``apart`` days before the next."""
    steps = F.explode(F.sequence(F.lit(0), F.lit((parts - 1) * apart), F.lit(apart))).alias("_after")
    moved = daily.select("day", "people", steps).select(F.expr("date_add(day, _after)").alias("day"), "people")
    return moved.join(days, "day", "left_semi").groupBy("day").agg(F.hll_union_agg("people").alias("people"))


def people_up_to_each_day(daily: DataFrame) -> DataFrame:
    """People who applied on each day, in the week and in the four weeks up to it.

    Four weeks are joined from four sketches of a week, not from 28 of a day.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    # Weeks that end after the last day are of no use; the days are a calendar's at most.
    days = F.broadcast(days)
    week = _joined(daily, 7, 1, days)
    result = days
    for name, sketches in (("applicants_1d", daily), ("applicants_7d", week), ("applicants_28d", _joined(week, 4, 7, days))):
        counted = sketches.select("day", F.hll_sketch_estimate("people").cast("double").alias(name))
        result = result.join(counted, "day", "left")
    return result.select(F.col("day").cast("string").alias("day_date"), *(
        F.coalesce(c, F.lit(0.0)).alias(c) for c in ("applicants_1d", "applicants_7d", "applicants_28d")))


# ---------------------------------------------------------------- misspelt names

def _shortened(name: str, kept: str) -> Column:
    """``name`` as it is and without each of its characters; ``kept`` is the other name, which must agree."""
    text = F.col(name)
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("rest"),
        i.alias("at"), F.substring(text, i, F.lit(1)).alias("character")))
    whole = F.array(F.struct(text.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("character")))
    return F.transform(F.concat(whole, cut), lambda v: F.struct(
        F.lit(name).alias("differs"), F.col(kept).alias("agrees"), v["rest"].alias("rest"),
        v["at"].alias("at"), v["character"].alias("character")))


def near_names(people: DataFrame) -> DataFrame:
    """Pairs of full names of which one part agrees and the other is a single edit away.

    ``people`` has each ``first_name`` and ``last_name`` once, with ``applications``. Two texts that are one
    inserted, removed, replaced or swapped character apart are equal once a character is left out of one or
    both, so names meet by an equality join on what is left, and the places of the characters left out tell
    real pairs from others. No pair is missed, and a common name isn't compared with all others.
    """
    variants = people.select(F.struct("applications", *PERSON).alias("person"), F.explode(F.concat(
        _shortened("first_name", "last_name"), _shortened("last_name", "first_name"))).alias("v")).select("person", "v.*")
    left, right = variants.alias("l"), variants.alias("r")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("differs", "agrees", "rest")]
    apart = F.abs(F.col("l.at") - F.col("r.at"))
    one_edit = (F.col("l.at") == 0) | (F.col("r.at") == 0) | (apart == 0) | (
        (apart == 1) & (F.col("l.character") == F.col("r.character")))
    # The one with more applications comes first, then the smaller name.
    ahead = (F.col("l.person.applications") > F.col("r.person.applications")) | (
        (F.col("l.person.applications") == F.col("r.person.applications"))
        & (F.struct("l.person.first_name", "l.person.last_name") < F.struct("r.person.first_name", "r.person.last_name")))
    pairs = left.join(right, [*same, ahead, one_edit]).select(F.col("l.person").alias("p"), F.col("r.person").alias("o")).distinct()
    return pairs.select("p.first_name", "p.last_name", "p.applications", F.col("o.first_name").alias("other_first_name"),
                        F.col("o.last_name").alias("other_last_name"), F.col("o.applications").alias("other_applications"))


def people_by_name(postings: DataFrame) -> DataFrame:
    """Applications of each full name, whatever its case and spacing."""
    names = _applicants(postings).select(collapse_spaces_lower("firstName").alias("first_name"),
                                         collapse_spaces_lower("lastName").alias("last_name"))
    return names.where("first_name <> '' AND last_name <> ''").groupBy(*PERSON).agg(F.count(F.lit(1)).alias("applications"))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def application_sessions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long people search for a job, and how often they apply meanwhile."""
    return application_sessions(applications_with_time(read_source(spark, source_dir, "posting_feed")))


def distinct_applicants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store who applied on each day as sketches; people per day, week and four weeks from these."""
    path = workspace.area(spark, "people", workspace.source_tag(source_dir), "daily")
    overwrite_parquet(daily_people(read_source(spark, source_dir, "postings")), path)
    return people_up_to_each_day(spark.read.parquet(path))


def misspelt_names_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant names that are probably misspellings of one another."""
    return near_names(people_by_name(read_source(spark, source_dir, "postings")))
