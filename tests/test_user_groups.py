"""Circles, communities and coordinated accounts against plain definitions on small graphs."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pytest

from chirpflow.operators.circles import retweet_circles
from chirpflow.operators.communities import retweet_communities
from chirpflow.operators.coordination import coordinated_accounts
from chirpflow.plans.archive_queries import archive_tweets

COLUMNS = "user_id bigint, is_retweet boolean, retweeted_user_id bigint, retweeted_tweet_id bigint, timestamp_ms bigint"


def made_up(spark, seed, users, retweets, hub=0):
    """Random retweets for the test, with unknown users, oneself and originals among them."""
    dice = random.Random(seed)
    rows = []
    for _ in range(retweets):
        u, v = (dice.choice([0, *range(1, users)]) for _ in "uv")
        v = hub if hub and dice.random() < 0.4 else v
        rows.append((u, True, dice.choice([v, v, v, None]), dice.randrange(12), dice.randrange(40) * 10_000))
    return spark.createDataFrame([*rows, *rows[:20], (1, False, None, None, 5)], COLUMNS)


def pairs_of(tweets):
    found = collections.Counter()
    for r in tweets.collect():
        a, b = r.user_id, r.retweeted_user_id
        if r.is_retweet and a and b and a != b:
            found[min(a, b), max(a, b)] += 1
    return found


@pytest.fixture(scope="module", params=["random", "hub", "archive"])
def tweets(request, spark, data_root):
    if request.param == "archive":
        return archive_tweets(spark, os.path.join(data_root, "odd")).cache()
    return made_up(spark, 4, 40, 260, hub=7 if request.param == "hub" else 0).cache()


def test_circles(tweets):
    near = collections.defaultdict(set)
    for a, b in pairs_of(tweets):
        near[a].add(b)
        near[b].add(a)
    core, left = {}, {u: set(v) for u, v in near.items()}
    for c in itertools.count(1):
        while weak := [u for u, v in left.items() if len(v) < c]:
            for u in weak:
                core[u] = c - 1
                for v in left.pop(u):
                    if v in left:
                        left[v].discard(u)
        if not left:
            break
    expected = {}
    for u, v in near.items():
        closed = sum(b in near[a] for a, b in itertools.combinations(v, 2))
        every = len(v) * (len(v) - 1) / 2
        expected[u] = (len(v), core[u], closed, closed / every if every else 0.0)
    found = {r.user_id: tuple(r)[1:] for r in retweet_circles(tweets).collect()}
    assert found.keys() == expected.keys()
    assert all(found[u] == pytest.approx(expected[u]) for u in expected)


def test_communities(tweets):
    pairs = pairs_of(tweets)
    rows = retweet_communities(tweets).collect()
    community = {r.user_id: r.community_id for r in rows}
    assert len(rows) == len(community) and set(community) == {u for pair in pairs for u in pair}
    members = collections.defaultdict(set)
    for u, c in community.items():
        members[c].add(u)
    assert all(min(m) == c for c, m in members.items())
    assert all(r.community_size == len(members[r.community_id]) for r in rows)
    weight, between, m = collections.Counter(), collections.Counter(), sum(pairs.values())
    for (a, b), w in pairs.items():
        weight[community[a]] += w
        weight[community[b]] += w
        between[min(community[a], community[b]), max(community[a], community[b])] += w
    assert all(2 * m * w <= weight[a] * weight[b] for (a, b), w in between.items() if a != b)
    for c, inside in members.items():
        reached = edge = {c}
        while edge:
            edge = {v for a, b in pairs for u, v in ((a, b), (b, a)) if u in edge and v in inside} - reached
            reached = reached | edge
        assert reached == inside


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_coordinated_accounts(tweets, min_shared):
    times = collections.defaultdict(set)
    for r in tweets.collect():
        if r.is_retweet and r.user_id:
            times[r.user_id].add((r.retweeted_tweet_id, r.timestamp_ms))
    partners, shared = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in itertools.combinations(times, 2):
        met = {t for t, at in times[a] for s, other in times[b] if t == s and abs(at - other) <= 60_000}
        if len(met) >= min_shared:
            for u, v in ((a, b), (b, a)):
                partners[u].add(v)
                shared[u] |= met
    expected = {}
    for u in partners:
        group = edge = {u}
        while edge:
            edge = set().union(*(partners[x] for x in edge)) - group
            group = group | edge
        expected[u] = (min(group), len(group), len(partners[u]), len(shared[u]))
    assert {r.user_id: tuple(r)[1:] for r in coordinated_accounts(tweets, 60_000, min_shared).collect()} == expected


def test_modularity_of_a_whole_archive(spark, data_root):
    tweets = archive_tweets(spark, os.path.join(data_root, "sf0.1"))
    pairs = pairs_of(tweets.select("user_id", "is_retweet", "retweeted_user_id"))
    community = {r.user_id: r.community_id for r in retweet_communities(tweets).collect()}
    m, inside, weight = sum(pairs.values()), 0, collections.Counter()
    for (a, b), w in pairs.items():
        inside += w * (community[a] == community[b])
        weight[community[a]] += w
        weight[community[b]] += w
    assert len(pairs) >= 500
    assert inside / m - sum((d / (2 * m)) ** 2 for d in weight.values()) >= 0.25
