"""Exact copies, hard negatives and conversation repair on small made-up rows, against plain versions."""

import hashlib
import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.llm import digest_index
from starmart.llm.conversation_repair import cheapest_repairs, repair_conversations
from starmart.llm.frequent_keys import join_counted
from starmart.llm.hard_negatives import mine_hard_negatives
from tests.llm.texts import odd_documents


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_equal_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    found = digest_index.exact_copies(spark, path)
    assert found.columns == [c[0] for c in con.execute(digest_index.REFERENCE_SQL).description]
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(digest_index.REFERENCE_SQL).fetchall())


def test_index_remembers_documents(spark, scratch):
    index = digest_index.open_index(spark, "remembered_texts", f"{scratch}/index", 4)
    first = odd_documents(spark, ["a  b", None, "", "c", "a\tb"])
    kept = digest_index.drop_copies(first, index, 4)
    assert kept.columns == first.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    # The same documents again: nothing changes.
    assert sorted(r.doc_id for r in digest_index.drop_copies(first, index, 4).collect()) == [0, 1, 3]
    more = spark.createDataFrame([(-5, "c"), (9, "new"), (8, "new")], "doc_id bigint, text string")
    # Another session opens the folder under a name of its own.
    again = digest_index.open_index(spark, "reopened_texts", f"{scratch}/index", 4)
    found = {r.id: (r.keep_id, r.copies, r.kept) for r in digest_index.add_documents(more, again, 4).collect()}
    assert found == {-5: (3, 1, False), 8: (8, 2, True), 9: (8, 2, False)}
    assert digest_index.add_documents(more.limit(0), again, 4).count() == 0


def test_join_with_frequent_and_rare_keys(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, -1).otherwise(F.col("id")).alias("key"))
    values = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    joined = join_counted(rows, values, "key", "copies", 5000)
    assert joined.count() == 5000
    assert joined.where("copies = 2000").count() == 2000


def _hard_negatives(rows, is_anchor, positives=5, negatives=3):
    whole = {i: (label, [int(x * 256 // 1) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and abs(x) < 1e9 for x in v)}
    out = []
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i) for i, (_, w) in whole.items() if i != a)
        for p, i in [s for s in scores if whole[s[1]][0] == label][:positives]:
            near = [(-n, j) for n, j in scores if whole[j][0] != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("components", [3, 70])
def test_hard_negatives_equal_plain_search(spark, components):
    r = random.Random(components)
    rows = [(i, r.randrange(3), [r.choice([0.0, r.gauss(0, 1)]) for _ in range(components)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(30)]  # equal vectors, so ties
    rows += [(400, 1, None), (401, None, rows[0][2]), (402, 1, [float("nan")] * components), (None, 1, rows[0][2]),
             (403, 2, [None] * components), (404, 1, [float("inf")]), (405, 1, []), (406, 0, rows[3][2][:2])]
    table = spark.createDataFrame([(*row, 1) for row in [*rows, rows[7]]],
                                  "vec_id bigint, label int, embedding array<double>, rank int")
    for at_once in (1 << 14, 20):
        found = mine_hard_negatives(table, F.col("vec_id") % 7 == 0, anchors_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == _hard_negatives(rows, lambda i: i % 7 == 0)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 7 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_repairs_fit_the_grammar_and_share_tails():
    r = random.Random(1)
    signatures = sorted("".join(r.choice("suaoSUAOX") for _ in range(r.randrange(12))) for _ in range(500))
    repairs = list(cheapest_repairs(iter(signatures)))
    assert repairs == [next(cheapest_repairs(iter([s]))) for s in signatures]
    for tail, (cost, audit) in zip(signatures, repairs, strict=True):
        made, spent, messages = "", 0, iter(tail[::-1])
        for edit in audit:
            symbol = next(messages) if edit != "I" else ""
            spent += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (symbol in "SUAO" and symbol != "" and edit != "D")
            if edit != "D":
                assert symbol != "X"
                made += symbol.lower() if edit == "K" else "a" if made[-1:] == "u" else "u"
        assert next(messages, None) is None
        assert re.fullmatch("(s?(ua)+)?", made) and spent == cost


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 3, "user", "Two"), (2, None, None, None),
        (None, 5, "tool", "x."), (3, 0, "assistant", " \n")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, audit string")
    found = {r.id: tuple(r)[1:] for r in repair_conversations(table).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        2: (2, 1, 1, 1, 3, 9, "DKRD", sha("user:One.\nassistant:Two")),
        None: (0, 0, 0, 0, 0, 3, "D", sha("")),
        3: (0, 1, 0, 0, 0, 3, "D", sha(""))}
    assert repair_conversations(table.limit(0)).count() == 0
