"""Schema inference and evolution against a plain-Python reading of the lines."""

import json

from paysift.plans import profile
from paysift.sources import feeds


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def brute(lines):
    out = {}
    for r in lines:
        text = r["line"]
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            e = out.setdefault(k, [set(), 0, 0, None])
            e[0].add(kind(v))
            e[1] += 1
            if v is not None:
                e[2] += 1
                e[3] = r["source_file"] if e[3] is None else min(e[3], r["source_file"])
    return {k: (sorted(a), b, c, d) for k, (a, b, c, d) in out.items()}


def test_inference_matches_python(spark, data_dir):
    root = f"{data_dir}/odd"
    lines = feeds.payment_lines(spark, root).collect()
    got = {
        r["field_name"]: (list(r["json_types"]), r["n_lines"], r["n_non_null"], r["first_file"])
        for r in profile.feed_schema_inference(spark, root).collect()
    }
    assert got == brute(lines)


def test_evolved_columns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wide = profile.evolve_payment_schema(spark, root)
    assert wide.columns[-2:] == ["app_version", "memo"]
    assert wide.filter("app_version IS NOT NULL").count() > 0


def test_every_field_gets_a_column_of_its_own(spark):
    """Made-up lines whose field names clash with each other, with lineage columns and with Spark's syntax."""
    from paysift.operators.bronze import evolve_schema

    texts = ['{"status": "a", "Status": "b", "geo.lat": 1, "line_no": "x"}', '{"status": null, "amount": null}', "{broken"]
    lines = spark.createDataFrame([("f", i, t, None) for i, t in enumerate(texts)], feeds.PAYMENT_LINES_SCHEMA)
    wide = evolve_schema(lines)
    assert wide.columns == ["source_file", "line_no", "amount", "status", "Status_2", "geo.lat", "line_no_2"]
    assert sorted(map(tuple, wide.collect())) == [("f", 0, None, "a", "b", "1", "x"), ("f", 1, None, None, None, None, None)]
    later = lines.union(spark.createDataFrame([("g", 0, '{"zip": 1}', None)], lines.schema))
    assert evolve_schema(later).columns == [*wide.columns, "zip"]


def test_only_whole_lines_in_strict_syntax_are_objects(spark):
    from paysift.functions.fields import parse_fields

    # Made-up lines, some of them deliberately broken.
    good = ['{"a": 1}', ' {"a": {"b": "}"}} ', '{"a": 1}\r', '{"a": "x"}\t', "{}"]
    bad = ['{"a": 1}{"a": 2}', '{"a": 1} junk}', "{'a': 1}", '{"a": 1', '[{"a": 1}]', '{"a": 1}, {"a": 2}', '{"a": 1}] x', "1", "", "null", None]
    df = spark.createDataFrame([(x, i < len(good)) for i, x in enumerate(good + bad)], "line string, ok boolean")
    for r in df.withColumn("m", parse_fields(df["line"])).collect():
        assert (r["m"] is not None) == r["ok"], r["line"]


def test_a_repeated_field_counts_with_its_last_value(spark):
    """Such a line is one object, so its payment must not be lost (made-up line)."""
    from paysift.operators.bronze import parse_with_rescue

    line = '{"memo": "a", "transaction_id": "t1", "memo": "b", "x": 1, "transaction_id": "t2"}'
    lines = spark.createDataFrame([("f", 1, line, None)], feeds.PAYMENT_LINES_SCHEMA)
    (row,) = parse_with_rescue(lines).collect()
    assert not row.is_corrupt and row.transaction_id == "t2" and row.extra_fields == {"memo": "b", "x": "1"}
    assert parse_with_rescue(lines).selectExpr("size(extra_fields)").first()[0] == 2
