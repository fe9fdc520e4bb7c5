"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written with its labels reversed ("www.example.com" as "com example
www "), so a host and all its subdomains share a prefix and form one interval
of the sorted keys. Intervals of different rules are nested or apart, never
crossing. URLs and rules are sorted together and swept once: for each nesting
depth the sweep remembers the rule host that was opened last. That is the stack
of active rules; its entries which the current key has left are recognised by
their prefix. URLs are dealt over buckets by their domain, the last two labels, and
a bucket sweeps only the rules of its domains and of top-level hosts. A domain with
very many URLs is spread over several buckets, which all get its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

RULE_SCHEMA = "host string, path string, verdict string"
# Host, path and verdict of the crawl's rules.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"
# Sorts below every character of a host name.
END = "\u0001"


def url_host(url: Column) -> Column:
    """Lower-case host: after the first "://" up to "/", "?", "#" or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_key(host: Column) -> Column:
    """Labels in reverse order, each closed by a low character."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), END), F.lit(END))


def _domain(key: Column) -> Column:
    """The first two labels of a reversed key. A rule of two labels or more shares it with all that it fits."""
    return F.substring_index(key, END, 2)


def _bucket(domain: Column, part: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(domain) + part, F.lit(buckets)).cast("int")


def apply_rules(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = DEFAULT_VERDICT,
                buckets: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``urls``.

    ``rules`` has columns host, path and verdict. A rule fits its host and all subdomains if the
    URL's path starts with the rule's path; of several the longest wins (the one with the longer
    host on a tie, then "allow" before "block"). ``rule`` is host and path of the winner, or null;
    then ``verdict`` is ``default``, as for null URLs and those without a host. Columns of ``urls``
    come back in ``row``, so that their names can't clash. Rules with a null host or path are ignored.
    ``buckets`` only spreads the work; it is the number of shuffle partitions unless given.
    """
    buckets = buckets or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_column)
    points = urls.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    points = points.withColumn("key", reversed_key(F.col("host")))

    entry = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == "allow").alias("allows"), F.col("host"), F.col("path"), F.col("verdict"))
    opened = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).groupBy(
        reversed_key(F.col("host")).alias("key")).agg(F.collect_set(entry).alias("rules"))
    opened = opened.withColumn("depth", F.size(F.split("key", END)) - 1)
    depths = [r.depth for r in opened.select("depth").distinct().sort("depth").collect()]
    if not depths:
        return points.select("row", "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))

    # Domains with more than a bucket's share of the URLs, fewer than there are buckets, get several.
    total = urls.count()
    hosts = urls.select(_domain(reversed_key(url_host(url))).alias("domain"))
    wide = F.broadcast(hosts.groupBy("domain").count().where(F.col("count") * buckets > total).select(
        "domain", F.ceil(F.col("count") * buckets / total).alias("parts")))
    points = points.withColumn("domain", _domain(F.col("key"))).join(wide, "domain", "left")
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    points = points.withColumn("bucket", _bucket(F.col("domain"), part, buckets)).drop("domain", "parts")
    parts = F.when(F.col("depth") < 2, buckets).otherwise(F.coalesce("parts", F.lit(1)))
    starts = opened.withColumn("domain", _domain(F.col("key"))).join(wide, "domain", "left").select(
        "key", "depth", "domain", F.struct("key", "rules").alias("opened"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    starts = starts.withColumn("bucket", _bucket(F.col("domain"), F.col("part"), buckets)).drop("domain", "part")

    swept = Window.partitionBy("bucket").orderBy("key", F.col("depth").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stack = F.array(*[F.last(F.when(F.col("depth") == d, F.col("opened")), ignorenulls=True).over(swept)
                      for d in depths])
    events = points.unionByName(starts, allowMissingColumns=True).withColumn("stack", stack)
    active = F.filter("stack", lambda s: s.isNotNull() & F.startswith(F.col("key"), s["key"]))
    fitting = F.filter(F.flatten(F.transform(active, lambda s: s["rules"])),
                       lambda r: F.startswith(F.col("path"), r["path"]))
    judged = events.where(F.col("depth").isNull()).select("row", "host", "path", F.array_max(fitting).alias("winner"))
    return judged.select("row", "host", "path", F.concat("winner.host", "winner.path").alias("rule"),
                         F.coalesce("winner.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the crawl's rules on the URL of every page."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url")
    judged = apply_rules(pages, spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
