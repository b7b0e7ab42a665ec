"""A brute-force, pure-Python statement of the ingestion rules, used as a test oracle.

It shares no code with the Spark ingestion: lines are decoded with the standard json
module after quoting bare keys, and every rule is checked in plain Python.
"""

from __future__ import annotations

import json
import re

_BARE_KEY = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)')
_DECODER = json.JSONDecoder()
_DIGITS = re.compile(r"-?[0-9]+")
_MISSING = object()


def _decode(value: str):
    text = value.strip(" \t\r\n")
    try:
        obj, _ = _DECODER.raw_decode(text)
        return obj
    except ValueError:
        pass
    try:
        obj, _ = _DECODER.raw_decode(_BARE_KEY.sub(r'\1"\2"\3', text))
        return obj
    except ValueError:
        return _MISSING


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2 ** 63) <= v < 2 ** 63 else None
    if isinstance(v, str) and _DIGITS.fullmatch(v):
        i = int(v)
        return i if -(2 ** 63) <= i < 2 ** 63 else None
    return None


def _text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify(value: str):
    """(reason, row): reason is None for an accepted line; row has the ten columns."""
    if not value.strip() or re.fullmatch(r"[ \t\r\n]*null[ \t\r\n]*", value):
        return "blank", None
    obj = _decode(value)
    if obj is _MISSING or not isinstance(obj, dict):
        return "not_object", None
    keys = ["id", "text", "user", "lang", "timestamp_ms"]
    if any(k not in obj for k in keys):
        return "missing_key", None
    tid, ts = _integer(obj["id"]), _integer(obj["timestamp_ms"])
    user = obj["user"]
    if (tid is None or ts is None or not isinstance(obj["lang"], str) or obj["text"] is None
            or not isinstance(user, dict)):
        return "bad_value", None
    uid, name = _integer(user.get("id")), user.get("name")
    if uid is not None and name is not None:
        user_id, user_name = uid, (name if isinstance(name, str) else _text(name))
    else:
        user_id, user_name = 0, None
    row = [tid, _text(obj["text"]), user_id, user_name, obj["lang"], ts]
    rs = obj.get("retweeted_status")
    if rs is None:
        return None, row + [False, None, None, 0]
    if not isinstance(rs, dict) or _integer(rs.get("id")) is None or not isinstance(rs.get("user"), dict):
        return "bad_retweet", row
    ruser = rs["user"]
    if ruser.get("id") is None:
        return None, row + [True, _integer(rs["id"]), None, 0]
    rid, followers = _integer(ruser.get("id")), _integer(ruser.get("followers_count"))
    if rid is None or followers is None:
        return "bad_retweet", row
    return None, row + [True, _integer(rs["id"]), rid, followers]


def is_complete_object(value: str) -> bool:
    """True when the line is one JSON object holding all five required keys."""
    obj = _decode(value)
    return isinstance(obj, dict) and all(
        k in obj for k in ("id", "text", "user", "lang", "timestamp_ms"))
