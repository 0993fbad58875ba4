"""Raw JSON loading checked against direct parsing of the same lines."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from encore.plans import staging


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def test_load_json_paths_brute_force(spark, sf001):
    got = {(r["file_path"], r["line_no"]): tuple(r[f"v{i}"] for i in range(1, 19))
           for r in staging.load_json_paths(spark, sf001).collect()}
    mapping = sorted(spark.read.parquet(f"{sf001}/log_jsonpaths.parquet").collect(), key=lambda r: r["position"])
    keys = [r["json_path"][3:-2] for r in mapping]
    expected = {}
    for r in spark.read.parquet(f"{sf001}/log_lines.parquet").collect():
        try:
            doc = json.loads(r["body"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        if isinstance(doc, dict):
            expected[(r["file_path"], r["line_no"])] = tuple(_text(doc.get(k)) for k in keys)
    assert got == expected


def test_audit_and_rejects_agree(spark, sf001):
    audit = staging.log_file_audit(spark, sf001).collect()
    rejects = staging.validate_log_lines(spark, sf001)
    loaded = staging.load_staging_events(spark, sf001).count()
    assert sum(r["valid_lines"] for r in audit) == loaded
    assert sum(r["invalid_lines"] for r in audit) == rejects.count()
    assert all(r["lines"] == r["valid_lines"] + r["invalid_lines"] for r in audit)
    reasons = {r["reason"] for r in rejects.collect()}
    assert reasons <= {"empty", "malformed", "not_object", "bad_value"}
    assert rejects.where((F.col("reason") == "bad_value") != F.col("column").isNotNull()).count() == 0


def test_late_lines_are_late(spark, sf001):
    rows = staging.late_log_lines(spark, sf001).collect()
    assert rows and all(r["days_late"] >= 1 and r["event_date"] < r["file_date"] for r in rows)


def test_timestamp_from_digits_brute_force(spark, sf001):
    got = {r["ts"]: r["start_time"] for r in staging.timestamp_from_digits(spark, sf001).collect()}
    samples = [20181101205710, 20181301000000, 1541105830796, 99991231235959, 20180229000000, 20200229000000]
    df = spark.createDataFrame([(s,) for s in samples], "ts bigint")
    from encore.functions.timestamps import digits_to_start_time
    small = {r["ts"]: r["st"] for r in df.select("ts", digits_to_start_time("ts").alias("st")).collect()}

    def parse(ts):
        s = str(ts).zfill(14)
        if len(s) > 14:
            return None
        try:
            return dt.datetime(int(s[:4]), int(s[4:6]), int(s[6:8]), int(s[8:10]), int(s[10:12]), int(s[12:14]))
        except ValueError:
            return None

    assert small == {s: parse(s) for s in samples}
    assert all(v == parse(k) for k, v in got.items())


def test_schema_drift_counts(spark, sf001):
    got = {r["key"]: (r["lines"], r["mapped"]) for r in staging.schema_drift_report(spark, sf001).collect()}
    counts = {}
    for r in spark.read.parquet(f"{sf001}/log_lines.parquet").collect():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            for k in doc:
                counts[k] = counts.get(k, 0) + 1
    assert {k: v[0] for k, v in got.items() if v[0]} == counts
    assert got["appVersion"][1] is False and got["artist"][1] is True
