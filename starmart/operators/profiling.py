"""Schema profiling of raw JSON lines: field paths and value types per file.

Every record is parsed once and named by its schema as text. A file has few different
schemas however many lines it has, and only these are taken apart into field paths.
A list whose elements differ in type has no exact schema; only records with such a
list are walked value by value, one nesting level per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAP = "map<string,variant>"
_LIST = "array<variant>"


# The parts of a schema's text: a field's name (quoted if it has special characters), or a type.
_SCHEMA_PARTS = r"((?:`(?:[^`]|``)*`|\w+): |OBJECT<|ARRAY<|>|[A-Z]+(?:\(\d+,\d+\))?)"
# Lists of numbers that may hold both integral and other ones, and values without a common type.
_INEXACT = r"VARIANT|ARRAY<.*(?:DOUBLE|FLOAT|DECIMAL\(\d+,[1-9])"
_ENTRIES = "array<struct<field_path:string,value_type:string>>"


def value_type(s: Column) -> Column:
    """Type of a value with schema ``s``: string, bigint (integral number), double (other number), boolean,
    struct or array; null for JSON null."""
    return (F.when(s.startswith("OBJECT"), "struct")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "bigint")
            .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), "bigint")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "double"))


def sampled(lines: DataFrame, ratio: float, keys: list[str]) -> DataFrame:
    """Deterministic per-line sample: the same lines on every run."""
    if ratio >= 1:
        return lines
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1_000_000))
    return lines.where(bucket < int(ratio * 1_000_000))


def json_records(lines: DataFrame, group: str, line_col: str = "line") -> DataFrame:
    """(group, record) for every JSON object on a line or in a top-level array."""
    v = lines.select(group, F.try_parse_json(F.col(line_col)).alias("v")).where(F.col("v").isNotNull())
    elems = F.try_variant_get("v", "$", _LIST)
    recs = v.select(group, F.explode(F.coalesce(elems, F.array("v"))).alias("r"))
    return recs.where(F.schema_of_variant("r").startswith("OBJECT"))


def schema_entries(schema: Column) -> Column:
    """Array of (field_path, value_type) of the fields in an object's schema.

    The schema's parts are read in order. ``open`` holds the paths of the objects and lists around the
    part, innermost first, and ``path`` the field that the next type belongs to.
    """

    def step(state: Column, part: Column) -> Column:
        path, within = state["path"], state["open"]
        name = F.substring(part, F.lit(1), F.length(part) - 2)
        name = F.when(name.startswith("`"), F.replace(F.regexp_replace(name, "^`|`$", ""), F.lit("``"), F.lit("`"))) \
            .otherwise(name)
        field = F.when(within[0] == "", name).otherwise(F.concat(within[0], F.lit("."), name))
        is_name, is_end = part.endswith(": "), part == ">"
        inner = F.when(part == "ARRAY<", F.concat(path, F.lit("[]"))).otherwise(path)
        kind = F.when(~is_name & ~is_end & (path != ""), value_type(part))
        return F.struct(
            F.when(is_name, field).when(is_end, path).otherwise(inner).alias("path"),
            F.when(is_end, F.slice(within, 2, F.size(within))).when(part.endswith("<"), F.concat(F.array(inner), within))
            .otherwise(within).alias("open"),
            F.when(kind.isNotNull(), F.array_append(state["found"], F.struct(
                path.alias("field_path"), kind.alias("value_type")))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit("").alias("path"), F.array(F.lit("")).alias("open"), F.array().cast(_ENTRIES).alias("found"))
    return F.aggregate(F.regexp_extract_all(schema, F.lit(_SCHEMA_PARTS)), start, step, lambda state: state["found"])


def field_types(records: DataFrame, group: str, record: str = "r") -> DataFrame:
    """Distinct (group, field_path, value_type) over all nested values of the records."""
    schema = F.schema_of_variant(record)
    schemas = records.select(group, schema.alias("schema")).distinct().withColumn(
        "inexact", F.col("schema").rlike(_INEXACT)).checkpoint(eager=True)
    found = schemas.where(~F.col("inexact")).select(group, F.inline(schema_entries(F.col("schema"))))
    if schemas.where("inexact").take(1):
        found = found.unionByName(walked_types(records.where(schema.rlike(_INEXACT)), group, record))
    return found.distinct()


def walked_types(records: DataFrame, group: str, record: str = "r") -> DataFrame:
    """What :func:`field_types` returns, found by looking at every value; right for lists of mixed types too."""
    frontier = records.select(group, F.lit("").alias("path"), F.col(record).alias("v"))
    found = None
    while True:
        as_map = F.try_variant_get("v", "$", _MAP)
        as_list = F.try_variant_get("v", "$", _LIST)
        fields = frontier.select(group, "path", F.explode(as_map).alias("k", "c")).select(
            group, F.when(F.col("path") == "", F.col("k")).otherwise(F.concat("path", F.lit("."), "k"))
            .alias("path"), F.col("c").alias("v"))
        items = frontier.where(F.col("path") != "").select(
            group, F.concat("path", F.lit("[]")).alias("path"), F.explode(as_list).alias("v"))
        children = fields.unionByName(items).withColumn("t", value_type(F.schema_of_variant("v"))) \
            .where(F.col("t").isNotNull())
        level = children.groupBy(group, F.col("path").alias("field_path"), F.col("t").alias("value_type")
                                 ).agg(F.max((F.col("t").isin("struct", "array")).cast("int")).alias("_nested"))
        # Each level is written to the checkpoint folder, so the next level starts from
        # stored values instead of re-parsing every line.
        level = level.checkpoint(eager=True)
        found = level if found is None else found.unionByName(level)
        if not level.where(F.col("_nested") == 1).take(1):
            break
        frontier = children.where(F.col("t").isin("struct", "array")).select(group, "path", "v") \
            .checkpoint(eager=True)
    if found is None:
        return records.sparkSession.createDataFrame([], f"{group} string, field_path string, value_type string")
    # A name that holds a dot can spell the same path as a nested field.
    return found.select(group, "field_path", "value_type").distinct()


def schema_groups(types: DataFrame, group: str) -> DataFrame:
    """Per group its signature (sorted distinct 'path:type' joined by ';') and the group count."""
    entries = types.select(group, F.concat("field_path", F.lit(":"), "value_type").alias("e")).distinct()
    sig = entries.groupBy(group).agg(F.array_join(F.array_sort(F.collect_list("e")), ";").alias("schema_signature"))
    sizes = sig.groupBy("schema_signature").agg(F.count(F.lit(1)).alias("files_in_group"))
    return sig.join(sizes, "schema_signature").select(group, "schema_signature", "files_in_group")
