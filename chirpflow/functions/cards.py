"""Text layouts of tweets and run summaries.

Every layout is one ``format_string`` call, so it runs in generated JVM code. ``%s``
prints a null as ``null``, a boolean as ``true``/``false`` and a BIGINT in decimal; text
is not escaped, so a card may span extra lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule lines: 62 '#' frame the basic and extended cards, 58 '#' the compact card.
RULE_62 = "#" * 62
RULE_58 = "#" * 58

# Six-field card of the language export.
BASIC_CARD_FORMAT = (
    RULE_62 + "\n* TweetID: %s\n* UserID: %s\n* UserName: %s\n* Language: %s"
    "\n* TimeStamp: %s\n* Text: %s\n" + RULE_62 + "\n\n"
)

# Ten-field card of the most-retweeted report.
EXTENDED_CARD_FORMAT = (
    RULE_62 + "\n* TweetID: %s\n* UserID: %s\n* UserName: %s\n* Language: %s"
    "\n* TimeStamp: %s\n* Text: %s\nRetweetid:%s\nRetweetuserid:%s\nFollowersCount:%s"
    "\nisretweet%s\n" + RULE_62 + "\n\n"
)

# Five-field compact card, without the language.
COMPACT_CARD_FORMAT = (
    "\n" + RULE_58 + "\nTweet Id: %s\nUser Id: %s\nUser Name: %s\nText: %s"
    "\nTime Stamp MS: %s\n" + RULE_58 + "\n"
)

# Run summary of a language export.
SUMMARY_FORMAT = ("Language: %s\nTotal number of tweets: %s\n"
                  "Total running time in nanoseconds: %s ns\n\n")


def basic_card() -> Column:
    """Six-field card of a tweet row."""
    return F.format_string(BASIC_CARD_FORMAT, "tweet_id", "user_id", "user_name", "lang",
                           "timestamp_ms", "text")


def extended_card() -> Column:
    """Ten-field card of a tweet row with retweet lineage."""
    return F.format_string(EXTENDED_CARD_FORMAT, "tweet_id", "user_id", "user_name", "lang",
                           "timestamp_ms", "text", "retweeted_tweet_id", "retweeted_user_id",
                           "retweeted_user_followers", "is_retweet")


def compact_card() -> Column:
    """Five-field compact card of a tweet row."""
    return F.format_string(COMPACT_CARD_FORMAT, "tweet_id", "user_id", "user_name", "text",
                           "timestamp_ms")


def summary_text() -> Column:
    """Text form of a run-summary row (lang, tweet_count, elapsed_ns)."""
    return F.format_string(SUMMARY_FORMAT, "lang", "tweet_count", "elapsed_ns")
