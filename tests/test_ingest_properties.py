"""Generated JSON lines: Spark ingestion agrees with the pure-Python statement of the rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from chirpflow.operators import ingest
from tests.oracle_parse import classify

# Made-up values of every JSON type a tweet field might carry in a dirty capture.
_SCALARS = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="0123456789-x .", max_size=22),
    st.text(max_size=12),
)
_IDS = st.one_of(st.integers(min_value=0, max_value=2 ** 63 - 1),
                 st.integers(min_value=0, max_value=2 ** 63 - 1).map(str), _SCALARS)
_USER = st.one_of(
    st.fixed_dictionaries({}, optional={"id": _IDS, "name": st.one_of(st.text(max_size=8), st.none())}),
    _SCALARS,
)
_RETWEETED = st.one_of(
    st.none(), _SCALARS,
    st.fixed_dictionaries({}, optional={
        "id": _IDS,
        "user": st.one_of(_SCALARS, st.fixed_dictionaries({}, optional={
            "id": _IDS, "followers_count": _IDS, "screen_name": st.text(max_size=5)}))}),
)
_TWEET = st.fixed_dictionaries({}, optional={
    "id": _IDS, "text": st.one_of(st.text(max_size=30), st.none(), st.integers()),
    "lang": st.one_of(st.sampled_from(["es", "en", "ES", " es"]), _SCALARS),
    "timestamp_ms": _IDS, "user": _USER, "retweeted_status": _RETWEETED,
    "extra": st.text(max_size=5),
})
_DAMAGE = st.sampled_from(["none", "none", "none", "cut", "trail", "array", "space"])


def _render(obj, damage):
    line = json.dumps(obj, ensure_ascii=False)
    if damage == "cut":
        return line[:-1]
    if damage == "trail":
        return line + " x"
    if damage == "array":
        return "[" + line + "]"
    if damage == "space":
        return "  " + line + "\t"
    return line


@settings(max_examples=15, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_TWEET, _DAMAGE), min_size=20, max_size=60))
def test_generated_lines(spark, batch):
    lines = [_render(obj, damage) for obj, damage in batch]
    capture = spark.createDataFrame(
        [(i, "generated.jsonl", i + 1, None, v) for i, v in enumerate(lines)],
        "line_id bigint, file_name string, line_no bigint, received_at timestamp, value string")
    expected_rows, expected_reasons = {}, {}
    for i, line in enumerate(lines):
        reason, row = classify(line)
        if reason is None:
            expected_rows[i] = tuple(row)
        else:
            expected_reasons[i] = reason
    got_rows = {r["line_id"]: tuple(r)[1:] for r in ingest.ingest_tweets_extended(capture).collect()}
    got_reasons = {r["line_id"]: r["reason"] for r in ingest.rejected_lines(capture).collect()}
    differ = [(lines[i], got_rows.get(i), expected_rows.get(i), got_reasons.get(i),
               expected_reasons.get(i)) for i in range(len(lines))
              if got_rows.get(i) != expected_rows.get(i)
              or got_reasons.get(i) != expected_reasons.get(i)]
    assert not differ, differ[:5]
