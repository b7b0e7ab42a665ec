"""Plan shape of the queries: no cartesian products, Python only in the heavy-hitter sketch."""

from __future__ import annotations

import os

import pytest

from chirpflow.plans import archive_queries as aq
from chirpflow.plans import capture_queries as cq

# Queries that return a plan without writing anything first.
PLANNED = [
    aq.filter_language_query, aq.filter_retweets_query, aq.count_tweets_query,
    aq.tweets_per_language_query, aq.hourly_volume_query, aq.retweets_per_user_query,
    aq.retweets_per_tweet_query, aq.retweeted_ids_query, aq.users_with_many_retweeted_query,
    aq.distinct_retweeters_per_user_query, aq.missing_originals_query, aq.user_activity_query,
    aq.retweet_delay_query, aq.retweet_cascades_query, aq.retweet_reach_query, aq.latest_retweeted_followers_query,
    aq.retweet_edges_query, aq.top_users_query, aq.top_tweets_query,
    aq.top_users_per_language_query, aq.tweets_by_top_users_query, aq.retweeted_tweets_query,
    aq.first_n_per_user_query, aq.report_first_retweeted_query, aq.report_top_retweeted_query,
    aq.language_report_query, aq.report_cards_query, aq.top_users_enriched_query,
    aq.author_at_posting_query, aq.similar_authors_query,
    aq.approx_distinct_retweeters_query, aq.approx_top_users_query,
    aq.approx_retweet_quantiles_query, aq.approx_authors_per_language_query,
    cq.scan_lines_query, cq.drop_incomplete_query, cq.strict_ingest_check_query,
    cq.ingest_quality_report_query, cq.deletion_audit_query,
]


@pytest.mark.parametrize("query", PLANNED, ids=lambda q: q.__name__)
def test_plan_shape(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python_nodes = [n for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")
                    if n in plan]
    assert not python_nodes


def test_grouped_limits_are_partial(spark, data_root):
    df = aq.report_first_retweeted_query(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
