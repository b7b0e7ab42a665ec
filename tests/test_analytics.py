"""Retweet analytics: hand-computed answers and DuckDB statements of each query."""

from __future__ import annotations

import collections
import datetime
import os

import duckdb
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import (audience, deletions, profiles, ranking, reports, retweets,
                                 tweets)
from chirpflow.plans import archive_queries as aq
from chirpflow.schema import EXTENDED_DDL
from chirpflow.sources import archive

# A small retweet log; seq is input order, rows 13 and 14 are one line delivered twice and
# tweet 401 is not in the log. All rows are made up for the test.
LOG = [
    (1, 101, 1, "es", None, None), (2, 102, 1, "es", None, None), (3, 103, 1, "en", None, None),
    (4, 104, 1, "es", None, None), (5, 201, 2, "en", None, None), (6, 301, 3, "ES", None, None),
    (7, 901, 7, "es", 101, 1), (8, 902, 7, "en", 103, 1), (9, 903, 8, "es", 104, 1),
    (10, 904, 9, "es", 104, 1), (11, 905, 7, "en", 201, 2), (12, 906, 8, "es", 301, 3),
    (13, 907, 7, "en", 401, 4), (14, 907, 7, "en", 401, 4),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(t, f"text {t}", u, f"user {u}", lang, 1000 + seq, rt is not None, rt, ru,
             0 if ru is None else 10 * ru, seq) for seq, t, u, lang, rt, ru in LOG]
    return spark.createDataFrame(rows, EXTENDED_DDL + ", seq BIGINT")


def test_language_filter_is_exact(log):
    assert sorted(r.tweet_id for r in tweets.filter_language(log, "es").collect()) == \
        [101, 102, 104, 901, 903, 904, 906]
    assert tweets.count_tweets(log, "xx").collect()[0]["tweet_count"] == 0


def test_rankings(log):
    assert [(r.user_id, r.retweet_count) for r in ranking.rank_users(log).orderBy("user_rank").collect()] == \
        [(1, 4), (4, 2), (2, 1), (3, 1)]
    assert [(r.tweet_id, r.retweet_count) for r in ranking.rank_tweets(log).orderBy("tweet_rank").collect()] == \
        [(104, 2), (401, 2), (101, 1), (103, 1), (201, 1), (301, 1)]
    assert [r.user_id for r in ranking.top_users(log, 3).orderBy("user_rank").collect()] == [1, 4, 2]


def test_semi_join_and_reports(log):
    assert sorted(r.tweet_id for r in reports.retweeted_tweets(log).collect()) == [101, 103, 104, 201, 301]
    first = reports.report_first_retweeted(log, 3, 2, order_by=[F.col("seq")])
    assert [(r.user_rank, r.tweet_id, r.pos) for r in first.orderBy("user_rank", "pos").collect()] == \
        [(1, 101, 1), (1, 103, 2), (3, 201, 1)]
    top = reports.report_top_retweeted(log, 3, 2)
    assert [(r.user_rank, r.tweet_id, r.retweet_count) for r in top.orderBy("user_rank", "pos").collect()] == \
        [(1, 104, 2), (1, 101, 1), (3, 201, 1)]
    many = retweets.users_with_many_retweeted(log, 2).collect()
    assert [(r.user_id, r.retweeted_tweets) for r in many] == [(1, 3)]


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("user_id"),
                                     (F.col("id") * 7919 % 97).alias("retweet_count"))
    ranked = ranking.global_rank(df, ranking.user_order(), "user_rank", num_partitions=13)
    got = [(r.user_id, r.user_rank) for r in ranked.collect()]
    expected = sorted(((u, (u * 7919) % 97) for u in range(5000)), key=lambda x: (-x[1], x[0]))
    assert sorted(got, key=lambda x: x[1]) == [(u, i + 1) for i, (u, _) in enumerate(expected)]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


SQL_CASES = {
    "flatten_records": (aq.flatten_records_query, archive.FLATTEN_RECORDS_SQL),
    "filter_language": (aq.filter_language_query, tweets.FILTER_LANGUAGE_SQL),
    "filter_retweets": (aq.filter_retweets_query, tweets.FILTER_RETWEETS_SQL),
    "count_tweets": (aq.count_tweets_query, tweets.COUNT_TWEETS_SQL),
    "tweets_per_language": (aq.tweets_per_language_query, tweets.TWEETS_PER_LANGUAGE_SQL),
    "hourly_volume": (aq.hourly_volume_query, tweets.HOURLY_VOLUME_SQL),
    "retweets_per_user": (aq.retweets_per_user_query, retweets.RETWEETS_PER_USER_SQL),
    "retweets_per_tweet": (aq.retweets_per_tweet_query, retweets.RETWEETS_PER_TWEET_SQL),
    "retweeted_ids": (aq.retweeted_ids_query, retweets.RETWEETED_IDS_SQL),
    "users_with_many_retweeted": (aq.users_with_many_retweeted_query, retweets.USERS_WITH_MANY_RETWEETED_SQL),
    "distinct_retweeters_per_user": (aq.distinct_retweeters_per_user_query, retweets.DISTINCT_RETWEETERS_PER_USER_SQL),
    "missing_originals": (aq.missing_originals_query, retweets.MISSING_ORIGINALS_SQL),
    "user_activity": (aq.user_activity_query, retweets.USER_ACTIVITY_SQL),
    "retweet_delay": (aq.retweet_delay_query, retweets.RETWEET_DELAY_SQL),
    "retweet_cascades": (aq.retweet_cascades_query, retweets.RETWEET_CASCADES_SQL),
    "retweet_reach": (aq.retweet_reach_query, retweets.RETWEET_REACH_SQL),
    "latest_retweeted_followers": (aq.latest_retweeted_followers_query, retweets.LATEST_RETWEETED_FOLLOWERS_SQL),
    "retweet_edges": (aq.retweet_edges_query, retweets.RETWEET_EDGES_SQL),
    "rank_users": (aq.rank_users_query, ranking.RANK_USERS_SQL),
    "rank_tweets": (aq.rank_tweets_query, ranking.RANK_TWEETS_SQL),
    "top_users": (aq.top_users_query, ranking.TOP_USERS_SQL),
    "top_tweets": (aq.top_tweets_query, ranking.TOP_TWEETS_SQL),
    "top_users_per_language": (aq.top_users_per_language_query, ranking.TOP_USERS_PER_LANGUAGE_SQL),
    "tweets_by_top_users": (aq.tweets_by_top_users_query, reports.TWEETS_BY_TOP_USERS_SQL),
    "retweeted_tweets": (aq.retweeted_tweets_query, reports.RETWEETED_TWEETS_SQL),
    "first_n_per_user": (aq.first_n_per_user_query, reports.FIRST_N_PER_USER_SQL),
    "report_first_retweeted": (aq.report_first_retweeted_query, reports.REPORT_FIRST_RETWEETED_SQL),
    "report_top_retweeted": (aq.report_top_retweeted_query, reports.REPORT_TOP_RETWEETED_SQL),
    "language_report": (aq.language_report_query, reports.LANGUAGE_REPORT_SQL),
    "apply_deletions": (aq.apply_deletions_query, deletions.APPLY_DELETIONS_SQL),
    "upsert_profiles": (aq.upsert_profiles_query, profiles.UPSERT_PROFILES_SQL),
    "similar_authors": (aq.similar_authors_query, audience.SIMILAR_AUTHORS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["tweet_records", "account_snapshots", "past_snapshots", "status_deletions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, folder, name):
    path, con = folder
    query, sql = SQL_CASES[name]
    assert _bag(query(spark, path).collect()) == _bag(con.execute(sql).fetchall())


@settings(max_examples=6, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=400),
       st.integers(min_value=1, max_value=9))
def test_global_rank_matches_sort(spark, counts, partitions):
    rows = [(i * 7 + 3, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "user_id bigint, retweet_count bigint")
    ranked = ranking.global_rank(df, ranking.user_order(), "user_rank", num_partitions=partitions)
    got = sorted((r.user_rank, r.user_id) for r in ranked.collect())
    expected = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert got == [(i + 1, u) for i, (u, _) in enumerate(expected)]
