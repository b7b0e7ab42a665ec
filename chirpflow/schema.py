"""Column layouts of the tables the library reads and writes."""

from __future__ import annotations

# The six columns of a simplified tweet.
TWEET_COLUMNS = ["tweet_id", "text", "user_id", "user_name", "lang", "timestamp_ms"]

# The four retweet-lineage columns added by extended ingestion.
LINEAGE_COLUMNS = ["is_retweet", "retweeted_tweet_id", "retweeted_user_id",
                   "retweeted_user_followers"]

EXTENDED_COLUMNS = TWEET_COLUMNS + LINEAGE_COLUMNS

TWEET_DDL = ("tweet_id BIGINT, text STRING, user_id BIGINT, user_name STRING, "
             "lang STRING, timestamp_ms BIGINT")
EXTENDED_DDL = (TWEET_DDL + ", is_retweet BOOLEAN, retweeted_tweet_id BIGINT, "
                "retweeted_user_id BIGINT, retweeted_user_followers BIGINT")

# The raw capture as landed: one row per line.
CAPTURE_DDL = ("line_id BIGINT, file_name STRING, line_no BIGINT, "
               "received_at TIMESTAMP, value STRING")

# The nested tweet archive.
RECORDS_DDL = (
    "id BIGINT, created_at STRING, text STRING, lang STRING, timestamp_ms BIGINT, "
    "source STRING, user STRUCT<id: BIGINT, name: STRING, screen_name: STRING, "
    "followers_count: BIGINT>, retweeted_status STRUCT<id: BIGINT, user: STRUCT<id: "
    "BIGINT, screen_name: STRING, followers_count: BIGINT>>"
)

SNAPSHOTS_DDL = ("user_id BIGINT, screen_name STRING, name STRING, followers_count BIGINT, "
                 "friends_count BIGINT, lang STRING, verified BOOLEAN, snapshot_at TIMESTAMP")

PAST_SNAPSHOTS_DDL = ("user_id BIGINT, screen_name STRING, name STRING, followers_count BIGINT, "
                      "snapshot_at TIMESTAMP")

DELETIONS_DDL = "status_id BIGINT, user_id BIGINT, deleted_at TIMESTAMP"

# The keys a JSON line must carry to be a tweet.
REQUIRED_KEYS = ["id", "text", "user", "lang", "timestamp_ms"]
