"""Properties of the warehouse and of the approximate and graph queries at sf0.01."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, identity, postings_analytics as pa, reports, warehouse
from starmart.sources.tables import read_source


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def wh(spark, source):
    return warehouse.current_warehouse(spark, source)


def test_reports_add_up(spark, wh):
    fact = wh.table("ft_applicants")
    n = fact.count()
    for build in (reports.company_activity, reports.sector_applications, reports.title_applications):
        assert build(wh).agg(F.sum("applications")).first()[0] == n
    assert reports.daily_applications(wh).agg(F.sum("applications")).first()[0] == fact.where("dateid != 0").count()
    assert reports.age_bands(wh).agg(F.sum("applications")).first()[0] == fact.where("age > 0").count()


def test_keys_unique_and_orphans(spark, wh):
    bad = {r.key_column for r in audits.check_key_uniqueness(wh).collect()}
    assert not bad & {"dt_company.companyid", "dt_advert.advertid", "dt_date.dateid", "ft_applicants.applicantid"}
    orphans = {r.relationship: r.orphan_rows for r in audits.check_foreign_keys(wh).collect()}
    assert orphans["ft_applicants.companyid -> dt_company.companyid"] == 0
    assert orphans["ft_applicants.advertid -> dt_advert.advertid"] == 0
    assert orphans["ft_applicants.dateid -> dt_date.dateid"] == wh.table("ft_applicants").where("dateid = 0").count()
    for t, k in (("dt_company", "companyid"), ("dt_advert", "advertid"), ("ft_applicants", "applicantid")):
        stats = wh.table(t).agg(F.min(k), F.max(k), F.count("*")).first()
        assert stats[0] == 1 and stats[1] == stats[2]


def test_refresh_twice_same_tables(spark, source, wh, tmp_path):
    root = str(tmp_path / "again")
    again, counts = warehouse.full_refresh(spark, source, root=root)
    for t in ("dt_company", "dt_advert", "ft_applicants"):
        assert again.table(t).exceptAll(wh.table(t)).count() == 0
        assert wh.table(t).exceptAll(again.table(t)).count() == 0
    assert counts["dt_date"] == 11324


def test_approximate_distinct_within_five_percent(spark, source):
    postings = read_source(spark, source, "postings")
    approx = pa.approx_distinct_applicants(postings)
    e = pa.applicant_elements(postings).where(F.col("a.firstName").isNotNull() & F.col("a.lastName").isNotNull())
    exact = e.groupBy(F.coalesce("company", F.lit("no_data")).alias("company")).agg(
        F.count_distinct("a.firstName", "a.lastName").alias("exact"), F.count("*").alias("n"))
    j = approx.join(exact, "company", "full")
    rows = j.collect()
    assert rows and all(r.elements == r.n for r in rows)
    assert all(abs(r.approx_applicants - r.exact) <= 0.05 * r.exact for r in rows)


def test_approximate_quantiles_within_rank_error(spark, source):
    postings = read_source(spark, source, "postings")
    q = {r.sector: r for r in pa.approx_age_quantiles(postings).collect()}
    ages = pa.applicant_elements(postings).where(F.col("a.age") > 0).select(
        F.coalesce("sector", F.lit("no_data")).alias("sector"), F.col("a.age").alias("age"))
    by_sector = {}
    for r in ages.collect():
        by_sector.setdefault(r.sector, []).append(r.age)
    assert set(q) == set(by_sector)
    for sector, values in by_sector.items():
        n = len(values)
        assert q[sector].applications == n
        for quant, v in ((0.5, q[sector].p50), (0.9, q[sector].p90)):
            assert sum(a <= v for a in values) >= (quant - 0.01) * n
            assert sum(a < v for a in values) <= (quant + 0.01) * n


def test_identity_components_match_union_find(spark, source, wh):
    postings = read_source(spark, source, "postings")
    got = {(r.company, r.city, r.sector): (r.representative, r.component_size)
           for r in identity.identity_components(wh, postings).collect()}
    comp = wh.table("dt_company").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    triples = [(r.company, r.city, r.sector) for r in comp]
    by_crc = {}
    for r in comp:
        by_crc.setdefault(r.firmidcrc32, []).append((r.company, r.city, r.sector))
    for members in by_crc.values():
        for m in members[1:]:
            union(members[0], m)
    def fill(c):
        return F.coalesce(c, F.lit("no_data"))
    links = postings.where(F.col("adverts.id").isNotNull()).select(
        F.col("adverts.id").alias("a"), fill(F.col("company")).alias("c"), fill(F.col("city")).alias("ci"),
        fill(F.col("sector")).alias("s")).distinct().collect()
    by_advert = {}
    for r in links:
        by_advert.setdefault(r.a, []).append((r.c, r.ci, r.s))
    for members in by_advert.values():
        for m in members[1:]:
            union(members[0], m)
    sizes = {}
    for t in triples:
        sizes[find(t)] = sizes.get(find(t), 0) + 1
    want = {t: ("|".join(find(t)), sizes[find(t)]) for t in triples}
    assert got == want


def test_sample_refresh(spark, source, tmp_path):
    counts = warehouse.sample_refresh(spark, source, root=str(tmp_path / "dev"))
    assert counts["dt_date"] == 100 and counts["dt_date_advert"] == 100
    assert 1 <= counts["dt_company"] <= 20


def test_failed_refresh_keeps_previous_load(spark, data_dir, tmp_path, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "wh")
    first, counts = warehouse.full_refresh(spark, source, root=root)
    before = sorted(tuple(r) for r in first.table("dt_company").collect())

    def broken(*args, **kwargs):
        raise RuntimeError("lost the fact load")

    monkeypatch.setattr(warehouse, "load_fact", broken)
    with pytest.raises(RuntimeError):
        warehouse.full_refresh(spark, source, root=root)
    again = warehouse.stored_warehouse(spark, root)
    assert again.folders == first.folders
    assert sorted(tuple(r) for r in again.table("dt_company").collect()) == before
    assert again.table("ft_applicants").count() == counts["ft_applicants"]
    monkeypatch.undo()
    second, _ = warehouse.full_refresh(spark, source, root=root)
    assert second.folders != first.folders
    assert warehouse.stored_warehouse(spark, root).folders == second.folders
