"""The capture reports against a brute-force Python statement of the report rules."""

from __future__ import annotations

import collections
import os

import pytest

from chirpflow.functions.cards import EXTENDED_CARD_FORMAT
from chirpflow.plans import jobs
from chirpflow.sources.capture import read_capture
from tests.oracle_parse import classify


def _fmt(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _expected(lines, k, n, by_popularity):
    tweets = []
    for r in lines:
        reason, row = classify(r["value"])
        if reason is None:
            tweets.append((r["line_id"], row))
    per_user = collections.Counter(row[8] for _, row in tweets if row[6] and row[8] is not None)
    per_tweet = collections.Counter(row[7] for _, row in tweets if row[6])
    top = sorted(per_user.items(), key=lambda x: (-x[1], x[0]))[:k]
    out = []
    for rank, (user, _) in enumerate(top, start=1):
        cands = [(lid, row) for lid, row in tweets if row[2] == user and row[0] in per_tweet]
        if by_popularity:
            cands.sort(key=lambda c: (-per_tweet[c[1][0]], c[1][0], c[0]))
        else:
            cands.sort(key=lambda c: c[0])
        for pos, (_, row) in enumerate(cands[:n], start=1):
            card = EXTENDED_CARD_FORMAT % tuple(_fmt(row[i]) for i in (0, 2, 3, 4, 5, 1, 7, 8, 9, 6))
            out.append((rank, pos, row[2], row[0], card))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_match_brute_force(spark, data_root, folder):
    capture = read_capture(spark, os.path.join(data_root, folder))
    lines = capture.select("line_id", "value").collect()
    coded = jobs.most_retweeted_report(capture, 10, 10, stage=False)
    assert sorted(tuple(r) for r in coded.collect()) == sorted(_expected(lines, 10, 10, False))
    described = jobs.top_tweets_of_top_users(capture, 10, 10, stage=False)
    got = sorted((r.user_rank, r.pos, r.user_id, r.tweet_id, r.card) for r in described.collect())
    assert got == sorted(_expected(lines, 10, 10, True))
