"""Company identity: dimension rows that are probably one firm.

Two company rows are linked when they share a checksum or when postings
with the same advert id carry both spellings; links are transitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import NO_DATA
from starmart.operators.graph import connected_components
from starmart.plans.warehouse import Warehouse, current_warehouse
from starmart.sources.tables import read_source


def company_components(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Per company row: its component's representative triple and the component size."""
    triple = F.struct("company", "city", "sector")
    nodes = companies.select(F.col("companyid").alias("node"), triple.alias("label"))
    by_checksum = companies.select(F.col("companyid").alias("node"),
                                   F.concat(F.lit("c:"), "firmidcrc32").alias("hub"))
    filled = postings.where(F.col("adverts.id").isNotNull()).select(
        F.coalesce("company", F.lit(NO_DATA)).alias("company"), F.coalesce("city", F.lit(NO_DATA)).alias("city"),
        F.coalesce("sector", F.lit(NO_DATA)).alias("sector"),
        F.concat(F.lit("a:"), F.col("adverts.id")).alias("hub")).distinct()
    by_advert = filled.join(companies, ["company", "city", "sector"]).select(
        F.col("companyid").alias("node"), "hub")
    comp = connected_components(nodes, by_checksum.unionByName(by_advert))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = companies.select(F.col("companyid").alias("node"), "company", "city", "sector") \
        .join(comp, "node").join(sizes, "component")
    rep = F.concat_ws("|", "component.company", "component.city", "component.sector")
    return out.select("company", "city", "sector", rep.alias("representative"), "component_size")


def identity_components(wh: Warehouse, postings: DataFrame) -> DataFrame:
    """Identity components of the written company dimension."""
    return company_components(wh.table("dt_company"), postings)


def company_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company rows grouped into probable firms: representative triple and component size."""
    return identity_components(current_warehouse(spark, source_dir), read_source(spark, source_dir, "postings"))
