"""People who apply: sketches per day and misspelt names against plain counts."""

import collections
import os

import duckdb
import pytest

from starmart.plans import people

PEOPLE = """
SELECT DISTINCT a.firstName AS f, a.lastName AS l,
       try_cast(regexp_extract(a.applicationDate, '^\\s*(-?[0-9]+)(\\.[0-9]+)?\\s*$', 1) AS BIGINT) // 86400 AS day
FROM (SELECT unnest(applicants) AS a FROM '{path}/postings.parquet')
WHERE a.firstName IS NOT NULL AND a.lastName IS NOT NULL AND day BETWEEN 10957 AND 22280
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_up_to_each_day(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = duckdb.sql(f"""
        WITH p AS ({PEOPLE.format(path=path)}), d AS (SELECT unnest(range(min(day), max(day) + 1)) AS day FROM p)
        SELECT strftime(DATE '1970-01-01' + d.day::INT, '%Y-%m-%d'), count(DISTINCT (f, l)) FILTER (p.day = d.day),
               count(DISTINCT (f, l)) FILTER (p.day > d.day - 7), count(DISTINCT (f, l))
        FROM d LEFT JOIN p ON p.day BETWEEN d.day - 27 AND d.day GROUP BY d.day""").fetchall()
    exact = {row[0]: [n if any(row[1:]) else 0 for n in row[1:]] for row in exact}
    found = {row[0]: row[1:] for row in people.distinct_applicants_report(spark, path).collect()}
    assert found.keys() == exact.keys()
    for day, numbers in exact.items():
        for estimate, n in zip(found[day], numbers, strict=True):
            # A day without anybody near it has one empty row in the plain count.
            assert abs(estimate - n) <= 0.05 * n or (n == 1 and estimate == 0), day


def test_people_in_any_period(spark):
    postings = spark.createDataFrame([([("Ada", "L", str(86400 * day)) for day in (18000, 18001, 18005)] + [("Bo", "L", str(86400 * 18001))],)],
                                     "applicants array<struct<firstName:string,lastName:string,applicationDate:string>>")
    daily = people.daily_people(postings)
    assert round(people.people_between(daily, "2019-04-14", "2019-04-15")) == 2
    assert round(people.people_between(daily, "2019-04-16", "2019-12-31")) == 1
    assert people.people_between(daily, "2020-01-01", "2020-12-31") == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _near(names):
    groups = collections.defaultdict(list)
    for f, l in names:
        groups[0, f].append((f, l))
        groups[1, l].append((f, l))
    pairs = set()
    for (side, _), group in groups.items():
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                if _one_edit(a[1 - side], b[1 - side]):
                    first, other = sorted((a, b), key=lambda n: (-names[n], n[0].encode(), n[1].encode()))
                    pairs.add((*first, names[first], *other, names[other]))
    return pairs


def test_near_names(spark, data_dir):
    made_up = ["ana", "anna", "nana", "aan", "ama", "aana", "é", "e", "ab", "ba", "abc", "bcd", "aaa", "aa", "a", "acb", "xyba"]
    names = {(f, l): 1 + (len(f) * 7 + len(l)) % 3 for f in made_up for l in ("b", "bb", "cb")}
    table = spark.createDataFrame([(*n, c) for n, c in names.items()], "first_name string, last_name string, applications bigint")
    found = people.near_names(table).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _near(names)
    counted = people.people_by_name(spark.read.parquet(f"{data_dir}/odd/postings.parquet"))
    names = {(r.first_name, r.last_name): r.applications for r in counted.collect()}
    assert set(map(tuple, people.near_names(counted).collect())) == _near(names)
