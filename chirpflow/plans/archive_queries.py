"""Queries over the nested tweet archive of a data folder.

Each function takes a session and a data folder and returns a DataFrame; queries that
write (tables, card folders, summaries) write into a fresh folder below the shared
folder and return what was written.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.cards import extended_card
from chirpflow.operators import (audience, circles, communities, coordination, deletions, graph, history, langid,
                                 mentions, profiles, ranking, reports, retweets, sketches, tweets)
from chirpflow.operators.search import SearchIndex
from chirpflow.session import fresh_dir
from chirpflow.sinks.cards import (CARD_BOUNDARY, append_compact_cards, export_cards, export_per_user,
                                   read_cards, write_run_summary)
from chirpflow.sinks.fs import glob_paths
from chirpflow.sources.archive import flatten_records, read_tweet_records
from chirpflow.sources.tables import (read_account_snapshots, read_past_snapshots,
                                      read_status_deletions)


def archive_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat tweets of the archive of a data folder."""
    return flatten_records(read_tweet_records(spark, data_dir))


def flatten_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "flat-tweets")
    archive_tweets(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def filter_language_query(spark, data_dir):
    return tweets.filter_language(archive_tweets(spark, data_dir), "es")


def filter_retweets_query(spark, data_dir):
    return tweets.filter_retweets(archive_tweets(spark, data_dir))


def count_tweets_query(spark, data_dir):
    return tweets.count_tweets(archive_tweets(spark, data_dir), "es")


def tweets_per_language_query(spark, data_dir):
    return tweets.tweets_per_language(archive_tweets(spark, data_dir))


def hourly_volume_query(spark, data_dir):
    return tweets.hourly_volume(archive_tweets(spark, data_dir))


def retweets_per_user_query(spark, data_dir):
    return retweets.retweets_per_user(archive_tweets(spark, data_dir))


def retweets_per_tweet_query(spark, data_dir):
    return retweets.retweets_per_tweet(archive_tweets(spark, data_dir))


def retweeted_ids_query(spark, data_dir):
    return retweets.retweeted_ids(archive_tweets(spark, data_dir))


def users_with_many_retweeted_query(spark, data_dir):
    return retweets.users_with_many_retweeted(archive_tweets(spark, data_dir), 10)


def distinct_retweeters_per_user_query(spark, data_dir):
    return retweets.distinct_retweeters_per_user(archive_tweets(spark, data_dir))


def missing_originals_query(spark, data_dir):
    return retweets.missing_originals(archive_tweets(spark, data_dir))


def user_activity_query(spark, data_dir):
    return retweets.user_activity(archive_tweets(spark, data_dir))


def retweet_delay_query(spark, data_dir):
    return retweets.retweet_delay(archive_tweets(spark, data_dir))


def retweet_cascades_query(spark, data_dir):
    return retweets.retweet_cascades(archive_tweets(spark, data_dir))


def retweet_reach_query(spark, data_dir):
    return retweets.retweet_reach(read_tweet_records(spark, data_dir))


def latest_retweeted_followers_query(spark, data_dir):
    return retweets.latest_retweeted_followers(archive_tweets(spark, data_dir))


def retweet_edges_query(spark, data_dir):
    return retweets.retweet_edges(archive_tweets(spark, data_dir))


def rank_users_query(spark, data_dir):
    return ranking.rank_users(archive_tweets(spark, data_dir))


def rank_tweets_query(spark, data_dir):
    return ranking.rank_tweets(archive_tweets(spark, data_dir))


def top_users_query(spark, data_dir):
    return ranking.top_users(archive_tweets(spark, data_dir), 10)


def top_tweets_query(spark, data_dir):
    return ranking.top_tweets(archive_tweets(spark, data_dir), 10)


def top_users_per_language_query(spark, data_dir):
    return ranking.top_users_per_language(archive_tweets(spark, data_dir), 3)


def tweets_by_top_users_query(spark, data_dir):
    return reports.tweets_by_top_users(archive_tweets(spark, data_dir), 10)


def retweeted_tweets_query(spark, data_dir):
    return reports.retweeted_tweets(archive_tweets(spark, data_dir))


def first_n_per_user_query(spark, data_dir):
    return reports.first_n_per_user(archive_tweets(spark, data_dir), 10)


def report_first_retweeted_query(spark, data_dir):
    return reports.report_first_retweeted(archive_tweets(spark, data_dir), 10, 10)


def report_top_retweeted_query(spark, data_dir):
    return reports.report_top_retweeted(archive_tweets(spark, data_dir), 10, 10)


def language_report_query(spark, data_dir):
    return reports.language_report(archive_tweets(spark, data_dir), "es", 10, 10)


def report_cards_query(spark, data_dir):
    return archive_tweets(spark, data_dir).select("tweet_id", extended_card().alias("card"))


def export_cards_query(spark, data_dir):
    folder = fresh_dir(spark, "export")
    kept = tweets.filter_language(archive_tweets(spark, data_dir), "es")
    export_cards(kept, folder, "es")
    return read_cards(spark, os.path.join(folder, "es"))


def append_compact_cards_query(spark, data_dir):
    folder = fresh_dir(spark, "compact")
    append_compact_cards(archive_tweets(spark, data_dir), folder)
    return read_cards(spark, folder, compact=True)


def export_per_user_query(spark, data_dir):
    folder = fresh_dir(spark, "per-user")
    report = reports.report_first_retweeted(archive_tweets(spark, data_dir), 10, 10)
    export_per_user(report, folder)
    return _per_user_back(spark, folder)


def _per_user_back(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of the per-author folders with user_id from the folder name and pos from
    the order within the author's file."""
    if not glob_paths(spark, os.path.join(folder, "user_id=*")):
        return spark.createDataFrame([], "user_id BIGINT, pos BIGINT, card STRING")
    files = spark.read.text(folder, wholetext=True)
    cards = files.select("user_id", F.posexplode(F.split("value", CARD_BOUNDARY)).alias("i", "card"))
    w = Window.partitionBy("user_id").orderBy("i")
    return (cards.where(F.length("card") > 0)
            .select(F.col("user_id").cast("bigint").alias("user_id"),
                    F.row_number().over(w).cast("bigint").alias("pos"),
                    F.regexp_replace("card", r"\n\z", "").alias("card")))


def run_summary_query(spark, data_dir):
    folder = fresh_dir(spark, "export")
    started = time.perf_counter_ns()
    kept = tweets.filter_language(archive_tweets(spark, data_dir), "es")
    _, observation = export_cards(kept, folder, "es")
    elapsed = max(time.perf_counter_ns() - started, 1)
    count = int(observation.get.get("tweet_count", 0))
    return write_run_summary(spark, os.path.join(folder, "_summary"), "es", count, elapsed)


def apply_deletions_query(spark, data_dir):
    path = fresh_dir(spark, "purged")
    purged = deletions.apply_deletions(archive_tweets(spark, data_dir),
                                       read_status_deletions(spark, data_dir))
    purged.write.parquet(path)
    return spark.read.parquet(path)


def upsert_profiles_query(spark, data_dir):
    table = profiles.ProfileTable(spark, fresh_dir(spark, "profiles"))
    snapshots = read_account_snapshots(spark, data_dir)
    table.merge(snapshots)
    table.merge(snapshots)
    return table.current()


def _all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and older profile snapshots together."""
    return (read_account_snapshots(spark, data_dir).select(*history.READING_COLUMNS)
            .unionByName(read_past_snapshots(spark, data_dir)))


def profile_history_query(spark, data_dir):
    # The recent snapshots come first, so the older ones are merged in late.
    table = history.ProfileHistory(spark, fresh_dir(spark, "profile-history"))
    table.merge(read_account_snapshots(spark, data_dir))
    table.merge(read_past_snapshots(spark, data_dir))
    return table.current()


def author_at_posting_query(spark, data_dir):
    return history.author_at_posting(archive_tweets(spark, data_dir), _all_snapshots(spark, data_dir))


def similar_authors_query(spark, data_dir):
    return audience.similar_authors(archive_tweets(spark, data_dir), 10)


def top_users_enriched_query(spark, data_dir):
    return profiles.top_users_enriched(archive_tweets(spark, data_dir),
                                       read_account_snapshots(spark, data_dir), 10)


def approx_distinct_retweeters_query(spark, data_dir):
    return sketches.approx_distinct_retweeters(archive_tweets(spark, data_dir))


def approx_top_users_query(spark, data_dir):
    return sketches.approx_top_users(archive_tweets(spark, data_dir), 10)


def approx_retweet_quantiles_query(spark, data_dir):
    return sketches.approx_retweet_quantiles(archive_tweets(spark, data_dir))


def approx_authors_per_language_query(spark, data_dir):
    return sketches.approx_authors_per_language(archive_tweets(spark, data_dir))


def retweet_pagerank_query(spark, data_dir):
    return graph.retweet_pagerank(archive_tweets(spark, data_dir))


def retweet_components_query(spark, data_dir):
    return graph.retweet_components(archive_tweets(spark, data_dir))


def detect_language_query(spark, data_dir):
    return langid.detect_language(archive_tweets(spark, data_dir))


def search_archive_query(spark, data_dir):
    """The texts of the most retweeted tweets, searched for in an index of the archive."""
    archive = archive_tweets(spark, data_dir)
    queries = ranking.top_tweets(archive, 10).where("text is not null").select(F.col("tweet_id").alias("query_id"), "text")
    return SearchIndex(spark, fresh_dir(spark, "search-index")).build(archive).search(queries, 10)


def retweet_circles_query(spark, data_dir):
    return circles.retweet_circles(archive_tweets(spark, data_dir))


def coordinated_accounts_query(spark, data_dir):
    return coordination.coordinated_accounts(archive_tweets(spark, data_dir))


def mention_network_query(spark, data_dir):
    return mentions.mention_network(archive_tweets(spark, data_dir), _all_snapshots(spark, data_dir))


def retweet_communities_query(spark, data_dir):
    return communities.retweet_communities(archive_tweets(spark, data_dir))
