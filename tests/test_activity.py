"""Bursts of hashtags and distinct users per span of hours, against exact counts."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest

from chirpflow.operators.active_users import ActiveUsers
from chirpflow.operators.ingest import ingest_tweets, ingest_tweets_extended
from chirpflow.operators.moments import bursts
from chirpflow.sources.capture import read_capture


def cheapest_course(tagged, totals):
    """All courses of a tag tried one by one: the runs of the cheapest with the fewest burst spans."""
    share = sum(tagged) / sum(totals)
    if share >= 0.5:
        return []
    costs = [[-(r * math.log(p) + (d - r) * math.log(1 - p)) for p in (share, 2 * share)] for r, d in zip(tagged, totals)]

    def cost(course):
        starts = sum(b and not a for a, b in zip((0, *course), course))
        return round(sum(c[s] for c, s in zip(costs, course)) + starts * math.log(len(totals)), 9), sum(course)

    best = min(itertools.product((0, 1), repeat=len(totals)), key=cost)
    runs = []
    for burst, group in itertools.groupby(range(len(totals)), key=best.__getitem__):
        group = list(group)
        if burst:
            runs.append((group[0], group[-1], sum(tagged[i] for i in group),
                         pytest.approx(sum(costs[i][0] - costs[i][1] for i in group))))
    return runs


def test_bursts_are_the_cheapest_course():
    dice = random.Random(2)
    several = 0
    for _ in range(300):
        totals = [dice.choice([3, 20, 60]) for _ in range(dice.randrange(1, 10))]
        tagged = [min(d, dice.choice([0, 0, 0, 1, 12, 30])) for d in totals]
        if not any(tagged):
            continue
        places = [i for i, r in enumerate(tagged) if r]
        found = bursts(places, [tagged[i] for i in places], np.cumsum([0, *totals]))
        expected = cheapest_course(tagged, totals)
        assert sorted((r["first"], r["last"], r["tweet_count"], r["weight"]) for r in found) == expected
        several += len(expected) > 1
    assert several > 5


def test_active_users(spark, data_root, scratch_dir):
    tweets = ingest_tweets(read_capture(spark, os.path.join(data_root, "sf0.01")))
    users = collections.defaultdict(set)
    for r in tweets.where("user_id != 0").select("lang", "timestamp_ms", "user_id").collect():
        users[r.lang, r.timestamp_ms // 3_600_000 * 3600].add(r.user_id)
    expected = {(lang, a, b): len(set().union(*(u for (x, h), u in users.items() if x == lang and a <= h <= b)))
                for lang, a in users for other, b in users if other == lang and a <= b}
    table = ActiveUsers(spark, scratch_dir)
    assert table.spans().count() == 0
    for batch in (tweets.where("line_id % 3 = 0"), tweets.where("line_id % 3 != 0"), tweets.where("line_id % 5 = 0")):
        table.add(batch)
    assert table.summaries().count() == len(users)
    found = {(r[0], r[1], r[2]): r[3] for r in table.spans().selectExpr(
        "lang", "unix_seconds(from_hour)", "unix_seconds(to_hour)", "est_users").collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())
