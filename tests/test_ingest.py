"""Parsing raw posting lines, quarantine reasons and schema profiling.

All posting lines here are made up for the tests.
"""


from starmart.operators.profiling import field_types, json_records, schema_groups, walked_types

LINES = [
    ("a.json", 1, '{"id":"P1","company":"Acme","adverts":{"id":"A1","activeDays":"30","publicationDateTime":1600000000}}'),
    ("a.json", 2, ""),
    ("a.json", 3, "   "),
    ("a.json", 4, '[{"id":"P2","adverts":{"id":"A2","publicationDateTime":"946684800"}},{"id":"P3"}]'),
    ("a.json", 5, "{broken"),
    ("a.json", 6, '{"id":"P4","Company":"wrong case","extra":1,"adverts":{"id":"A4","publicationDateTime":"n/a"}}'),
    ("b.json", 1, '  {"id":"P5","company":"Caf\\u00e9","adverts":{"id":"A5","publicationDateTime":" 1600000000 "}}  '),
    ("b.json", 2, "42"),
    ("b.json", 3, '{"id":"P6","adverts":{"id":7,"publicationDateTime":"1600000000"}}'),
    ("b.json", 4, '[{"id":"P7","adverts":{"id":"A7","publicationDateTime":"1600000000"}}]'),
    ("b.json", 5, '[]'),
    ("b.json", 1, '  {"id":"P5","company":"Caf\\u00e9","adverts":{"id":"A5","publicationDateTime":" 1600000000 "}}  '),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_number bigint, line string")


def test_schemas_give_the_types_of_a_walk_over_all_values(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/posting_lines.parquet").select("file_name", "line")
    odd = [r'{"a":[1,"x",null],"b":[1,2.5],"c":[],"d":[[1],[2]],"e":null}',
           r'{"a.b":1,"A`b":{"":[{"x":1},{"x":"y"}]},"OBJECT<":{"a: b>":true},"1":12345678901234567890123}',
           r'{"c":[{"x":1,"y":{}},{"x":2}],"ä ö":1.0,"f":[1.5]}', r'[{"g":1},{"g":"1"}]', "{}", "7"]
    odd = spark.createDataFrame([(f"odd{i}", line) for i, line in enumerate(odd)], "file_name string, line string")
    for table in (lines, odd):
        records = json_records(table, "file_name")
        found, walked = field_types(records, "file_name"), walked_types(records, "file_name")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, walked.collect()))


def test_schema_profile_and_groups(spark):
    # Made-up files with planted drift: one lacks sector, one has activeDays as text.
    lines = [
        ("f1", 1, '{"id":"1","sector":"IT","adverts":{"activeDays":3},"applicants":[{"age":3,"skills":["a"]}]}'),
        ("f2", 1, '{"id":"2","sector":"IT","adverts":{"activeDays":4},"applicants":[{"age":4,"skills":["b"]}]}'),
        ("f3", 1, '{"id":"3","adverts":{"activeDays":5},"applicants":[{"age":5,"skills":["c"]}]}'),
        ("f4", 1, '{"id":"4","sector":"IT","adverts":{"activeDays":"6"},"applicants":[{"age":6,"skills":[]}]}'),
        ("f4", 2, '{"id":"5","sector":null,"x":1.5,"adverts":{"activeDays":"6"},"applicants":[{"age":6,"skills":["d"]}]}'),
        ("f5", 1, "{broken"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    types = field_types(json_records(df, "file_name"), "file_name")
    rows = {(r.file_name, r.field_path, r.value_type) for r in types.collect()}
    assert ("f1", "applicants[].skills[]", "string") in rows
    assert ("f1", "applicants[]", "struct") in rows
    assert ("f1", "adverts.activeDays", "bigint") in rows
    assert ("f4", "adverts.activeDays", "string") in rows
    assert ("f4", "x", "double") in rows
    assert not any(f == "f3" and p == "sector" for f, p, _ in rows)
    assert not any(f == "f5" for f, _, _ in rows)
    groups = {r.file_name: r.files_in_group for r in schema_groups(types, "file_name").collect()}
    assert groups == {"f1": 2, "f2": 2, "f3": 1, "f4": 1}
