"""Ingestion of raw JSON lines: edge cases, a brute-force oracle and the plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import ingest
from chirpflow.sources.capture import read_capture, scan_lines
from tests.oracle_parse import classify, is_complete_object

BASE = '{"id":1,"text":"t","lang":"en","timestamp_ms":"5","user":{"id":7,"name":"n"}}'
RT = ',"retweeted_status":{"id":101,"user":{"id":1,"followers_count":250}}}'


def _capture(spark, lines):
    return spark.createDataFrame(
        [(i, "f.jsonl", i + 1, None, v) for i, v in enumerate(lines)],
        "line_id bigint, file_name string, line_no bigint, received_at timestamp, value string")


# (line, expected extended row or reason); every line here is made up for the test.
CASES = [
    (BASE, (1, "t", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('"id":1', '"id":"1"').replace('"5"', "5"), (1, "t", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('"id":1', '"id":995000000000000001'), (995000000000000001, "t", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('"text":"t"', '"text":""'), (1, "", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('{"id":7,"name":"n"}', '{"id":7}'), (1, "t", 0, None, "en", 5, False, None, None, 0)),
    (BASE.replace('{"id":7,"name":"n"}', "{}"), (1, "t", 0, None, "en", 5, False, None, None, 0)),
    ("{'id':1,text:'t',lang:'en',timestamp_ms:'5',user:{id:7,name:'n'}}", (1, "t", 7, "n", "en", 5, False, None, None, 0)),
    ("", "blank"), ("   ", "blank"), ("\t", "blank"), ("null", "blank"),
    (BASE.replace('"lang":"en",', ""), "missing_key"),
    ('{"delete":{"status":{"id":1,"user_id":2}},"timestamp_ms":"9"}', "missing_key"),
    (BASE[:-1], "not_object"), ("[" + BASE + "]", "not_object"), ("42", "not_object"),
    (BASE.replace('"lang":"en"', '"lang":null'), "bad_value"),
    (BASE.replace('"lang":"en"', '"lang":5'), "bad_value"),
    (BASE.replace('"5"', '"x"'), "bad_value"),
    (BASE.replace('"5"', '""'), "bad_value"),
    (BASE.replace('"id":1', '"id":1.5'), "bad_value"),
    (BASE.replace('"id":1', '"id":99999999999999999999'), "bad_value"),
    (BASE.replace('{"id":7,"name":"n"}', '"x"'), "bad_value"),
    (BASE.replace('"text":"t"', '"text":null'), "bad_value"),
    (BASE.replace('"name":"n"', '"name":null'), (1, "t", 0, None, "en", 5, False, None, None, 0)),
    (BASE + " x", (1, "t", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('"text":"t"', '"text":{"a":1}'), (1, '{"a":1}', 7, "n", "en", 5, False, None, None, 0)),
    (BASE[:-1] + RT, (1, "t", 7, "n", "en", 5, True, 101, 1, 250)),
    (BASE[:-1] + ',"retweeted_status":{"id":101,"user":{"followers_count":250}}}', (1, "t", 7, "n", "en", 5, True, 101, None, 0)),
    (BASE[:-1] + ',"retweeted_status":{"id":101,"user":{"id":1}}}', "bad_retweet"),
    (BASE[:-1] + ',"retweeted_status":{}}', "bad_retweet"),
    (BASE[:-1] + ',"retweeted_status":"x"}', "bad_retweet"),
    (BASE[:-1] + ',"retweeted_status":null}', (1, "t", 7, "n", "en", 5, False, None, None, 0)),
    (BASE.replace('"lang":"en"', '"lang":"ES"'), (1, "t", 7, "n", "ES", 5, False, None, None, 0)),
]


def test_edge_cases(spark):
    cap = _capture(spark, [line for line, _ in CASES])
    ext = {r["line_id"]: tuple(r)[1:] for r in ingest.ingest_tweets_extended(cap).collect()}
    base = {r["line_id"]: tuple(r)[1:] for r in ingest.ingest_tweets(cap).collect()}
    reasons = {r["line_id"]: r["reason"] for r in ingest.rejected_lines(cap).collect()}
    for i, (line, expected) in enumerate(CASES):
        if isinstance(expected, tuple):
            assert ext.get(i) == expected, line
            assert base.get(i) == expected[:6], line
            assert i not in reasons
        else:
            assert i not in ext, line
            assert reasons.get(i) == expected, line
            assert (i in base) == (expected == "bad_retweet"), line


def test_complete_objects(spark):
    cap = _capture(spark, [line for line, _ in CASES])
    kept = {r["line_id"] for r in ingest.drop_incomplete(cap).collect()}
    for i, (line, expected) in enumerate(CASES):
        assert (i in kept) == (expected not in ("blank", "missing_key", "not_object")), line


def test_strict_mode(spark):
    ok = _capture(spark, [BASE, "", "null", '{"delete":{"status":{"id":1}}}'])
    assert ingest.ingest_strict(ok).count() == 1
    with pytest.raises(ingest.StrictIngestError):
        ingest.ingest_strict(_capture(spark, [BASE, BASE[:-1]]))
    bad_retweet = _capture(spark, [BASE[:-1] + ',"retweeted_status":"x"}'])
    assert ingest.ingest_tweets(bad_retweet, on_error="fail").count() == 1
    with pytest.raises(ingest.StrictIngestError):
        ingest.ingest_tweets_extended(bad_retweet, on_error="fail")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_against_python_oracle(spark, data_root, folder):
    capture = read_capture(spark, os.path.join(data_root, folder))
    lines = scan_lines(capture).collect()
    expected_rows, expected_reasons = {}, {}
    for r in lines:
        reason, row = classify(r["value"])
        if reason is None:
            expected_rows[r["line_id"]] = tuple(row)
        else:
            expected_reasons[r["line_id"]] = reason
    got_rows = {r["line_id"]: tuple(r)[1:] for r in ingest.ingest_tweets_extended(capture).collect()}
    got_reasons = {r["line_id"]: r["reason"] for r in ingest.rejected_lines(capture).collect()}
    assert got_rows == expected_rows
    assert got_reasons == expected_reasons
    outcome = {r["line_id"]: expected_reasons.get(r["line_id"], "accepted") for r in lines}
    expected_report = {}
    for r in lines:
        count, values = expected_report.get(outcome[r["line_id"]], (0, set()))
        values.add(r["value"])
        expected_report[outcome[r["line_id"]]] = (count + 1, values)
    report = {r["outcome"]: (r["line_count"], r["distinct_values"])
              for r in ingest.ingest_quality_report(capture).collect()}
    assert report == {k: (c, len(v)) for k, (c, v) in expected_report.items()}
    strict = {r["line_id"] for r in ingest.strict_ingest_check(capture).collect()}
    assert strict == {i for i, why in expected_reasons.items() if why not in ("blank", "missing_key")}
    complete = {r["line_id"] for r in ingest.drop_incomplete(capture).collect()}
    assert complete == {r["line_id"] for r in lines if is_complete_object(r["value"])}


def test_one_parse_per_line(spark, small_dir):
    plan = ingest.ingest_tweets_extended(read_capture(spark, small_dir))._jdf \
        .queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
