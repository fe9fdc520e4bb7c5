"""Reading the source tables and writing warehouse tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import TABLES, text_width

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


# Nested record tables whose rows fan out (unnest, parsing), with the columns
# used to spread them when they are scanned in too few splits.
WIDE_TABLES = {
    "postings": ["id", "adverts.id", "company"],
    "posting_feed": ["delivery_id"],
    "posting_lines": ["file_name", "line_number"],
}


def is_narrow(df: DataFrame) -> bool:
    """True when ``df`` is scanned in fewer splits than the cluster has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash-spread ``df`` over the cluster when its scan has fewer splits than cores.

    A large table is already scanned in many splits and is returned as is;
    a small file stored as one row group would otherwise keep every
    downstream step (unnest, parsing, broadcast joins) in a single task.
    Hashing a few columns needs no sort, unlike a round-robin spread.
    """
    if is_narrow(df):
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(cores, F.xxhash64(*[F.col(c) for c in columns]))
    return df


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return spread(df, WIDE_TABLES[name]) if name in WIDE_TABLES else df


# Upper bound of rows per written file, so a large bucket is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the content of the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def conform(df: DataFrame, table: str, widths: bool = False) -> DataFrame:
    """Columns of a warehouse table in declared order and type.

    Integers that do not fit ``int`` raise an error instead of wrapping; with
    ``widths``, so do texts wider than declared.
    """
    cols = []
    for name, typ in TABLES[table]:
        c = F.col(name)
        if typ == "int":
            c = F.when(
                c.isNotNull() & ((c < INT_MIN) | (c > INT_MAX)),
                F.raise_error(F.lit(f"{table}.{name}: value does not fit int")),
            ).otherwise(c).cast("int")
        else:
            c = c.cast("string")
            if widths:
                width = text_width(table, name)
                c = F.when(
                    F.length(c) > width,
                    F.raise_error(F.lit(f"{table}.{name}: text longer than {width}")),
                ).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def fit_checks(table: str, columns: list[str], widths: bool = False) -> dict:
    """Aggregates flagging (1) values of ``columns`` that do not fit ``table``'s types.

    Declared text widths count only with ``widths``: they are limits of an SQL
    database, and the stored tables keep texts of any length.
    """
    types = dict(TABLES[table])
    checks = {}
    for name in columns:
        if name not in types:
            continue
        if types[name] == "int":
            bad = (F.col(name) < INT_MIN) | (F.col(name) > INT_MAX)
        elif widths:
            bad = F.length(F.col(name).cast("string")) > text_width(table, name)
        else:
            continue
        checks[name] = F.max(bad.cast("int"))
    return checks


def raise_unfit(table: str, values: dict) -> None:
    bad_cols = [n for n, v in values.items() if v == 1]
    if bad_cols:
        raise ValueError(f"{table}: values do not fit declared types in {bad_cols}")


def check_fits(df: DataFrame, table: str, widths: bool = False) -> None:
    """Fail before writing anything if a value of ``df`` does not fit ``table``, in one aggregate pass."""
    checks = fit_checks(table, df.columns, widths)
    row = df.agg(*[c.alias(n) for n, c in checks.items()]).first()
    raise_unfit(table, row.asDict())
