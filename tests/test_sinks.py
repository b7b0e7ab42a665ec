"""Text sinks: exact bytes, existing folders, appends and per-author files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from chirpflow.functions.cards import RULE_58, RULE_62
from chirpflow.schema import EXTENDED_DDL
from chirpflow.sinks.cards import (append_compact_cards, export_cards, export_per_user,
                                   read_cards, write_run_summary)

# Two made-up tweets: one with a multi-line text and a null name, one retweet.
ROWS = [
    (995000000000000001, "línea uno\nlínea dos 🎉", 7, None, "es", 1778955239904, False, None, None, 0),
    (995000000000000002, "RT @a: hola", 8, "Ocho", "es", 1778955239905, True, 995000000000000001, 7, 250),
]


@pytest.fixture
def tweets(spark):
    return spark.createDataFrame(ROWS, EXTENDED_DDL)


def _files_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_export_bytes_and_count(spark, tweets, scratch_dir):
    _, observation = export_cards(tweets, scratch_dir, "es")
    text = _files_text(os.path.join(scratch_dir, "es"))
    first = (RULE_62 + "\n* TweetID: 995000000000000001\n* UserID: 7\n* UserName: null\n"
             "* Language: es\n* TimeStamp: 1778955239904\n* Text: línea uno\nlínea dos 🎉\n"
             + RULE_62 + "\n\n\n")
    assert first in text
    assert len(text) == len(first) + len(RULE_62 + "\n* TweetID: 995000000000000002\n* UserID: 8\n"
                                         "* UserName: Ocho\n* Language: es\n* TimeStamp: 1778955239905\n"
                                         "* Text: RT @a: hola\n" + RULE_62 + "\n\n\n")
    assert observation.get["tweet_count"] == 2
    assert sorted(r.card for r in read_cards(spark, os.path.join(scratch_dir, "es")).collect()) == \
        sorted(r.card for r in export_cards_cards(tweets).collect())
    with pytest.raises(AnalysisException):
        export_cards(tweets, scratch_dir, "es")


def export_cards_cards(tweets):
    from chirpflow.functions.cards import basic_card
    return tweets.select(basic_card().alias("card"))


def test_empty_export_counts_zero(spark, tweets, scratch_dir):
    _, observation = export_cards(tweets.where("lang = 'xx'"), scratch_dir, "xx")
    assert observation.get.get("tweet_count", 0) == 0


def test_append_twice_keeps_files(spark, tweets, scratch_dir):
    folder = os.path.join(scratch_dir, "compact")
    append_compact_cards(tweets, folder)
    append_compact_cards(tweets, folder)
    cards = [r.card for r in read_cards(spark, folder, compact=True).collect()]
    one = ("\n" + RULE_58 + "\nTweet Id: 995000000000000002\nUser Id: 8\nUser Name: Ocho\n"
           "Text: RT @a: hola\nTime Stamp MS: 1778955239905\n" + RULE_58 + "\n")
    assert cards.count(one) == 2 and len(cards) == 4


def test_per_user_files_in_pos_order(spark, scratch_dir):
    rows = [(r[0] + 10 * pos,) + r[1:] + (rank, pos)
            for rank, r in ((1, ROWS[0]), (2, ROWS[1])) for pos in (3, 1, 2)]
    report = spark.createDataFrame(rows, EXTENDED_DDL + ", user_rank bigint, pos bigint")
    export_per_user(report, os.path.join(scratch_dir, "per-user"))
    folders = sorted(f for f in os.listdir(os.path.join(scratch_dir, "per-user"))
                     if f.startswith("user_id="))
    assert folders == ["user_id=7", "user_id=8"]
    parts = glob.glob(os.path.join(scratch_dir, "per-user", "user_id=7", "part-*"))
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    positions = [text.index(f"* TweetID: {ROWS[0][0] + 10 * pos}\n") for pos in (1, 2, 3)]
    assert positions == sorted(positions)


def test_run_summary_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    write_run_summary(spark, path, "es", 2, 12345)
    assert _files_text(path) == ("Language: es\nTotal number of tweets: 2\n"
                                 "Total running time in nanoseconds: 12345 ns\n\n")
