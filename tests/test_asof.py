"""The as-of join against a plain search, with a key that holds most rows. All rows are made up."""

import random

from starmart.operators.asof import join_last_state


def test_equals_search_for_the_last_state(spark):
    r = random.Random(5)

    def key():
        return r.choice(["hot", "hot", "hot", "a", "b", "c", None])

    states = [(key(), r.choice([None, *range(40)]), i, r.choice(["x", None])) for i in range(300)]
    events = [(i, key(), r.choice([None, *range(45)])) for i in range(400)] + [(0, "hot", 20)] * 3 + [(1, "unknown", 5)]

    def last(k, t):
        before = [s for s in states if k is not None and t is not None and s[0] == k and s[1] is not None and s[1] <= t]
        return max(before, key=lambda s: s[1:3])[2:] if before else (None, None)

    want = sorted(((*e, *last(*e[1:])) for e in events), key=repr)
    table = spark.createDataFrame(states, "key string, time int, number int, status string")
    asked = spark.createDataFrame(events, "id int, key string, at int")
    # With a floor of 0, keys with more than an equal share of the rows are split.
    for ranges, floor in ((1, 0), (7, 0), (40, 0), (40, 100_000)):
        found = join_last_state(asked, table, "key", "at", ["time", "number"], ["number", "status"], ranges, floor)
        assert found.columns == ["id", "key", "at", "number", "status"]
        assert sorted(map(tuple, found.collect()), key=repr) == want
    assert join_last_state(asked.limit(0), table, "key", "at", ["time", "number"], ["status"]).count() == 0
    assert join_last_state(asked, table.limit(0), "key", "at", ["time"], ["status"]).where("status is null").count() == len(events)


def test_moves_rows_once_unless_a_key_is_large(spark):
    states = spark.range(50).selectExpr("id % 5 AS key", "id AS time", "id AS number")
    events = spark.range(200).selectExpr("if(id % 9 = 0, null, id % 5) AS key", "if(id % 7 = 0, null, id) AS at", "id")
    found = join_last_state(events, states, "key", "at", ["time"], ["number"], 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan
    assert found.where("key IS NULL OR at IS NULL").where("number IS NOT NULL").count() == 0
    assert found.count() == 200
