"""Language identification from tweet text.

A multinomial naive Bayes model over hashed character n-grams, trained and applied with
DataFrame aggregations. Hashing bounds the model at ``buckets x languages`` rows,
whatever the corpus size, so it is broadcast to score every text without a shuffle on
the (heavily skewed) n-gram keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.sinks.cards import stage_table

# Language codes the detector learns and predicts.
LANGUAGES = ["es", "en", "fr", "ca", "pt", "it", "de"]

# Character bigrams and trigrams; with the word-edge spaces they also carry single
# letters such as accented ones.
NGRAM_SIZES = (2, 3)
BUCKETS = 1 << 17
# Bucket id outside the hash range, joined by every text and every language.
MARKER = -1
SMOOTHING = 0.05


def _normalised(text: Column) -> Column:
    """Lower-case text with links and mentions removed and spaces marking word edges."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"https?://\S+|@\w+|#\w+|^rt\b", " ")
    t = F.regexp_replace(t, r"[\s\p{Punct}\d]+", " ")
    return F.concat(F.lit(" "), F.trim(t), F.lit(" "))


def _grams(t: Column) -> Column:
    """Array of every overlapping n-gram of a normalised text (n in ``NGRAM_SIZES``).

    Non-overlapping n-grams are cut by a regular expression from each of the n start
    offsets, which together give all overlapping ones, using only built-in expressions.
    """
    parts = []
    for n in NGRAM_SIZES:
        pattern = "(" + "." * n + ")"
        for offset in range(n):
            shifted = F.substring(t, offset + 1, 1 << 30) if offset else t
            parts.append(F.regexp_extract_all(shifted, F.lit(pattern), 1))
    return F.flatten(F.array(*parts))


def explode_grams(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per n-gram bucket occurrence of ``df.text``, with the ``keep`` columns.

    The text is normalised once per row (an explode keeps the optimizer from inlining
    the normalisation into every n-gram), then its n-grams are cut and hashed.
    """
    normalised = df.select(*keep, F.explode(F.array(_normalised(F.col("text")))).alias("_t"))
    grams = normalised.select(*keep, F.explode(_grams(F.col("_t"))).alias("_g"))
    return grams.select(*keep, F.pmod(F.xxhash64("_g"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def train_language_model(labelled: DataFrame) -> DataFrame:
    """Model rows (bucket, lang, weight, prior, unseen) from (text, lang) examples.

    ``weight`` is log P(bucket | lang) minus the unseen-bucket log probability, so a
    text's score needs only the buckets the language has seen.
    """
    grams = explode_grams(labelled, ["lang"])
    counts = stage_table(grams.groupBy("lang", "bucket").agg(F.count(F.lit(1)).alias("n")),
                         "language-counts")
    # Smoothing spreads over the buckets seen in training (at most BUCKETS): one number.
    vocabulary = counts.select("bucket").distinct().count()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    docs = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    all_docs = F.sum("docs").over(_whole())
    denominator = F.col("total") + F.lit(SMOOTHING * vocabulary)
    per_lang = (totals.join(docs, "lang")
                .select("lang",
                        (F.log(F.col("docs")) - F.log(all_docs)).alias("prior"),
                        F.log(F.lit(SMOOTHING) / denominator).alias("unseen"),
                        denominator.alias("denominator")))
    seen = (counts.join(F.broadcast(per_lang), "lang")
            .select("bucket", "lang",
                    (F.log((F.col("n") + F.lit(SMOOTHING)) / F.col("denominator"))
                     - F.col("unseen")).alias("weight"),
                    "prior", "unseen"))
    # One zero-weight row per language under MARKER, so that every text is scored for
    # every language, including languages that share no n-gram with it.
    marker = per_lang.select(F.lit(MARKER).alias("bucket"), "lang",
                             F.lit(0.0).alias("weight"), "prior", "unseen")
    return seen.unionByName(marker)


def _whole():
    # Used over one row per language only: a bounded frame.
    return Window.partitionBy()


def predict_language(texts: DataFrame, model: DataFrame, key: str = "tweet_id") -> DataFrame:
    """(key, predicted): the most probable language of each text.

    The model is bounded by construction and broadcast. A text's score per language is
    prior + (number of its n-grams) x unseen + the sum of weights of its seen n-grams;
    a text without n-grams gets the language with the highest prior.
    """
    grams = (explode_grams(texts, [key])
             .groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("tf")))
    length = grams.groupBy(key).agg(F.sum("tf").alias("len"))
    markers = texts.select(key, F.lit(MARKER).alias("bucket"), F.lit(0).cast("bigint").alias("tf"))
    grams = grams.unionByName(markers)
    scored = (grams.join(F.broadcast(model), "bucket")
              .groupBy(key, "lang", "prior", "unseen")
              .agg(F.sum(F.col("tf") * F.col("weight")).alias("seen")))
    totals = (scored.join(length, key, "left")
              .select(key, "lang",
                      (F.col("prior") + F.coalesce(F.col("len"), F.lit(0)) * F.col("unseen")
                       + F.col("seen")).alias("score")))
    return totals.groupBy(key).agg(F.max_by("lang", "score").alias("predicted"))


def detect_language(tweets: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Train on labelled originals and predict the held-out ones.

    Labelled tweets are originals whose stated language is one of ``LANGUAGES``; those
    with ``tweet_id % holdout_mod == 0`` are held out. One row per held-out tweet id:
    tweet_id, its stated lang and the predicted code. Without training tweets every
    prediction is the first of ``LANGUAGES``.
    """
    labelled = (tweets.where(~F.col("is_retweet") & F.col("lang").isin(LANGUAGES))
                .select("tweet_id", "lang", "text"))
    held = F.pmod(F.col("tweet_id"), F.lit(holdout_mod)) == 0
    model = train_language_model(labelled.where(~held))
    test = labelled.where(held).groupBy("tweet_id").agg(
        F.first("lang").alias("lang"), F.first("text").alias("text"))
    predicted = predict_language(test, model)
    return test.join(predicted, "tweet_id", "left").select(
        "tweet_id", "lang", F.coalesce("predicted", F.lit(LANGUAGES[0])).alias("predicted"))


def accuracy(predictions: DataFrame) -> float:
    """Share of predictions equal to the stated language."""
    row = predictions.agg(F.avg((F.col("predicted") == F.col("lang")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else math.nan
