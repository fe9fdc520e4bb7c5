"""Operators that compare rows with each other, against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import line_dedup, simhash, stages, url_rules
from tests.llm.texts import odd_documents, prose


def test_every_value_has_one_home_and_near_ones_meet():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.int64)
    row, home = simhash.near_anchors(a, 0)
    assert sorted(row) == list(range(3000))
    b = a.copy()
    for _ in range(3):
        b ^= np.int64(1) << rng.integers(0, 63, 3000, dtype=np.int64)
    near, far = (set(zip(*map(np.ndarray.tolist, simhash.near_anchors(x, n)), strict=True)) for x, n in ((a, 1), (b, 2)))
    assert {i for i, _ in near & far} == set(range(3000))


def _groups(ids, prints, most=3):
    """Smallest id that each row reaches over links, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for d, h in zip(ids, group, strict=True) if h == g and d is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_rows_at_anchors_are_not_sent_to_every_task(spark):
    prints = spark.range(50).select((F.col("id") * 2654435761).alias("fingerprint"))
    links = simhash.fingerprint_links(prints)
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_corpus_stage_keeps_rows_at_anchors_from_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i % 40)) for i in range(80)], "doc_id bigint, text string")
    collected = []
    plain = simhash.fingerprint_links

    def links(*args):
        found = plain(*args)
        found.collect()
        collected.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(simhash, "fingerprint_links", links)
    assert stages.one_of_each_group(spark, docs, "").count() == 40
    assert collected and "Broadcast" not in collected[0]


def test_near_duplicates_are_joined_without_the_driver(spark):
    docs = spark.createDataFrame([(i, prose(i % 40)) for i in range(80)], "doc_id bigint, text string")
    for found, rows in ((simhash.near_duplicates(docs), 80), (stages.one_of_each_group(spark, docs, ""), 40)):
        assert len(found.collect()) == rows
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_equal_all_pairs(spark):
    r = random.Random(3)
    texts = [None, "", "one word", "One  word"]
    for i in range(12):
        words = prose(i, 200).split()
        texts.append(" ".join(words))
        for _ in range(r.randrange(6)):
            words[r.randrange(200)] = "changed"
            texts.append(" ".join(words))
    docs = odd_documents(spark, texts)
    rows = simhash.near_duplicates(docs).collect()
    prints = [simhash.text_fingerprint(texts[x.id or 0]) for x in rows]
    assert [x.fingerprint & (2 ** 64 - 1) for x in rows] == prints
    assert [x.component_id for x in rows] == _groups([x.id for x in rows], prints)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == sorted({x.component_id for x in rows})
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_id_with_two_texts_keeps_both(spark):
    docs = spark.createDataFrame([(1, prose(1)), (1, prose(2)), (1, prose(2))], "doc_id bigint, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted([prose(1), prose(2)])


def test_url_rules_equal_plain_check(spark):
    r = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "net", "x.net", "A.com:80", "a..com", ""]
    paths = ["", "/", "/e", "/e/", "/e/f?q=/e/", "/E/#/e/"]
    rules = [(h, p, r.choice(["allow", "block"])) for h in hosts[:6] for p in paths[1:4] if r.random() < 0.6]
    urls = [None, "", "a.com/e/", "x://", *[f"http://{h}{p}" for h in hosts for p in paths]] * 2

    def judge(host, path):
        fit = [(len(h) + len(p), len(h), v == "allow", h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fit)[3:] if fit else (None, "allow")

    table = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], "page_id int, url string, host string, depth int")
    judged = url_rules.apply_rules(table, spark.createDataFrame([*rules, (None, "/", "block")], url_rules.RULE_SCHEMA))
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()
    rows = judged.collect()
    assert len(rows) == len(urls)
    for x in rows:
        rest = (x.row.url or "").partition("://")[2]
        end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
        path = rest[end:].partition("?")[0].partition("#")[0]
        assert (x.host, x.path) == (rest[:end].lower(), path), x
        assert (x.rule, x.verdict) == judge(x.host, x.path), x
    # However the work is spread, one domain with most of the URLs included, the verdicts are the same.
    listed = spark.createDataFrame(rules, url_rules.RULE_SCHEMA)
    many = table.unionByName(spark.range(3000).selectExpr(
        "int(1000 + id) AS page_id", "concat('http://', id % 50, '.b.a.com/e/', id) AS url", "'clash' AS host", "1 AS depth"))
    one, spread = (sorted(map(repr, url_rules.apply_rules(many, listed, buckets=n).collect())) for n in (1, 60))
    assert one == spread and len(one) == 3000 + len(urls)
    none = url_rules.apply_rules(table, spark.createDataFrame([], url_rules.RULE_SCHEMA))
    assert none.where("verdict = 'allow' AND rule IS NULL").count() == len(urls)


def test_boilerplate_goes_per_host(spark):
    rows = [(i, f"menu\n{prose(i, 8)}\n\n menu \nonce", "a") for i in range(10)]
    rows += [(i, f"menu\n{prose(i, 8)}", "b") for i in range(10, 13)] + [(20, None, "a"), (21, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("lines", F.lit("clash"))
    found = {r.row.doc_id: r for r in line_dedup.drop_boilerplate(docs).collect()}
    assert found[3].text == f"{prose(3, 8)}\n" and (found[3].n_lines, found[3].n_dropped) == (5, 3)
    assert found[11].text.startswith("menu\n")
    assert found[20].text is None and (found[20].n_lines, found[21].text) == (0, "")
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_of_some_pages_goes_and_copied_articles_stay(spark):
    texts = [f"{prose(i, 8)}\nAll about us" if i % 14 == 0 else prose(i, 8) for i in range(200)] + [prose(500, 8)] * 30
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    found = {r.row.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert found == {i: t.removesuffix("\nAll about us") for i, t in enumerate(texts)}


def test_pipeline_keeps_unlabelled_documents(spark, scratch):
    texts = [prose(i, 80) for i in range(40)] + [prose(3, 80), None, "", "12 34"]
    rows = [(i, t, None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", prose(5, 80))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    done = corpus_pipeline.run(spark, scratch)
    # The copy, the texts without letters and the benchmark passage go.
    assert {r.doc_id for r in done.where("restored").collect()} == set(range(40)) - {5}


def test_stages_return_the_documents_columns(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = docs.count()
    for stage in (stages.keep_known_languages, stages.without_boilerplate, stages.one_of_each_group,
                  stages.without_benchmark_texts):
        out = stage(spark, docs, source)
        assert out.columns == docs.columns and kept * 0.8 < out.count() <= kept
    done = stages.encoded(spark, docs, source)
    assert done.where("restored").count() == kept
