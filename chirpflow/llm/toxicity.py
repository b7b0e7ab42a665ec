"""Toxicity of documents by a support vector machine over a gapped subsequence kernel.

Two words are alike when they share four-letter subsequences; a subsequence counts less the
more it is stretched by letters between. Inserted characters and gaps therefore lower the
likeness of a disguised insult to the plain one only a little. The machine is trained on the
words of labelled sentences in the space of a few hundred landmark words (Nyström method).
Its decision is a weighted sum of kernel values with the landmarks, which equals one weight
per subsequence, so a word is scored in time linear in its length.

A document is as toxic as its most toxic word (up to the machine's margin); a logistic curve fitted on the training
documents turns that into a score from 0 to 1.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chirpflow.llm.common import staged

LETTERS = 32  # a to z, a few classes of other letters, and the word's edge
EDGE = 31
FEATURES = 1 << 16  # subsequences are hashed to this many weights
SPAN = 6
DECAY = 0.7
OFFSETS = list(itertools.combinations(range(1, SPAN), 3))
REMEMBERED_WORDS = 150_000  # about 30 MB
# Characters that stand in for letters.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")
SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def letter_codes(word: str) -> list[int]:
    """A word's letters as codes between two edge marks; other characters are skipped."""
    codes = [EDGE]
    for c in word.lower().translate(STAND_INS):
        if "a" <= c <= "z":
            codes.append(ord(c) - 96)
        elif c.isalpha():
            codes.append(27 + ord(c) % 4)
    return [*codes, EDGE]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All stretched four-letter subsequences: (word index, subsequence code, weight).

    Weights fall with the stretch and are scaled so that every word has length about one.
    """
    codes = [letter_codes(w) for w in words]
    sizes = np.array([len(c) for c in codes], np.int64)
    chars = np.array(list(itertools.chain.from_iterable(codes)), np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    found = []
    for i, j, last in OFFSETS:
        inside = np.flatnonzero(owner[last:] == owner[:-last]) if len(chars) > last else owner[:0]
        code = chars[inside]
        for step in (i, j, last):
            code = code * LETTERS + chars[inside + step]
        code = (code * 2654435761 >> 12) % FEATURES
        found.append((owner[inside], code, np.full(len(inside), DECAY ** (last - 3))))
    which, code, weight = (np.concatenate(x) for x in zip(*found))
    norm = np.sqrt(np.bincount(which, weight ** 2, minlength=len(words)))
    return which, code, weight / norm[which]


def kernel_with(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Subsequence kernel of words (rows) with landmarks (columns)."""
    table = np.zeros((len(landmarks), FEATURES), np.float32)
    which, code, weight = subsequences(landmarks)
    np.add.at(table, (which, code), weight)
    result = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 2000):
        part = words[start:start + 2000]
        which, code, weight = subsequences(part)
        for k in range(len(landmarks)):
            result[start:start + len(part), k] = np.bincount(
                which, weight * table[k, code], minlength=len(part))
    return result


def linear_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of an L2-regularised squared-hinge machine, by Newton steps with halving."""
    def loss(w):
        return w @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    now = loss(w)
    while True:
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        step = np.linalg.solve(np.eye(len(w)) + x[active].T @ a, a.T @ y[active]) - w
        size = 1.0
        while loss(w + size * step) > now and size > 1e-6:
            size /= 2
        after = loss(w + size * step)
        if not now - after > 1e-6 * now:
            return w
        w, now = w + size * step, after


def logistic_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(toxic | value), with targets drawn in from 0 and 1."""
    high, low = toxic.sum(), len(toxic) - toxic.sum()
    target = np.where(toxic == 1, (high + 1) / (high + 2), 1 / (low + 2))
    x = np.stack([values, np.ones_like(values)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def document_words(text: str | None) -> set[str]:
    """Distinct words of a text, with words spelled out letter by letter also joined."""
    words = set((text or "").split())
    words.update("".join(run.split()) for run in SPELLED_OUT.findall(text or ""))
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per subsequence and the logistic curve over a document's most toxic word."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = -30.0

    def word_values(self, words: list[str]) -> np.ndarray:
        which, code, weight = subsequences(words)
        return np.bincount(which, weight * self.weights[code], minlength=len(words))

    def scorer(self) -> Callable[[pd.Series], pd.Series]:
        """Scores of texts; remembers the values of words within one task."""
        known: dict[str, float] = {}

        def score(texts: pd.Series) -> pd.Series:
            worst = np.zeros(len(texts))
            for start in range(0, len(texts), 64):
                documents = [document_words(t) for t in texts.iloc[start:start + 64]]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = list(set().union(*documents).difference(known))
                known.update(zip(new, self.word_values(new).tolist()))
                for i, words in enumerate(documents, start):
                    worst[i] = min(1.0, max(map(known.__getitem__, words), default=0.0))
            value = np.clip(self.slope * worst + self.intercept, -700, 700)
            return pd.Series(1 / (1 + np.exp(-value)))

        return score


def toxicity_score(model: ToxicityModel, text) -> F.Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""
    score = model.scorer()

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return score(texts)

    return scored(text)


def toxic_words(sample: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """Words that explain why the sample's documents (``id``, ``toxic``, ``words``) are toxic.

    Every toxic document names the one word that tells it best from clean ones, if that word's share of
    toxic documents is higher than chance allows among all words. Documents explained that way leave, and
    the others are looked at again. So a word that merely keeps company with an insult isn't taken for
    one. Returns the named words with the number of documents that named them, and a table of all words
    (``word``) beyond chance.
    """
    words = sample.select(F.explode("words").alias("word")).agg(F.count_distinct("word")).first()[0]
    limit = 2 * float(np.log(max(words, 2)))
    left, named = sample, {}
    suspects = sample.sparkSession.createDataFrame([], "word string")
    while True:
        n, toxic = left.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not toxic:
            return named, suspects
        share, base = F.col("hits") / F.col("n"), toxic / n
        clean_part = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
        strong = staged(
            left.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")).where(share > base)
            .select("word", (F.col("n") * (share * F.log(share / base) + clean_part)).alias("evidence"))
            .where(F.col("evidence") > limit), "toxic-words")
        best = staged(left.where("toxic = 1").select("id", F.explode("words").alias("word")).join(strong, "word")
                      .groupBy("id").agg(F.max(F.struct("evidence", "word")).alias("best"))
                      .select("id", "best.word"), "toxic-votes")
        votes = best.groupBy("word").count().collect()
        if not votes:
            return named, suspects
        for word, count in votes:
            named[word] = named.get(word, 0.0) + count
        suspects = suspects.union(strong.select("word"))
        left = left.join(best.select("id"), "id", "left_anti")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000,
                 sample_words: int = 20_000, landmarks: int = 256,
                 cost: float = 10.0) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a 0/1 ``toxic`` in ``labels``.

    The fit uses at most ``sample_docs`` labelled documents, chosen by a hash of their id, and at most
    ``sample_words`` clean words besides the most toxic-looking word of each clean document, which are
    added before the machine is trained again. Null labels are skipped; an id labelled twice counts as
    toxic if any label says so. Without labelled documents of both kinds every text scores 0.
    """
    nothing = ToxicityModel(np.zeros(FEATURES, np.float32))
    chosen = staged(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
                    .agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs), "toxic-labels")

    @F.pandas_udf("array<string>")
    def plain_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({"".join(filter(str.isalpha, w.lower().translate(STAND_INS)))
                                           for w in document_words(t)} - {""}))

    # The sample has a fixed bound, so it is sent to the documents and not they to it.
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select(F.monotonically_increasing_id().alias("id"), "toxic", plain_words("text").alias("words")),
                    "toxic-sample")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return nothing
    bad, suspects = toxic_words(sample)
    good = {r.word: 1.0 for r in sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.avg("toxic").alias("share")).where(F.col("share") <= toxic / n)
            .orderBy(F.xxhash64("word"), "word").limit(sample_words).select("word").collect()}
    if not bad or not good:
        return nothing
    insults = sorted(bad, key=lambda w: (-bad[w], w))
    examples = [(w, bad[w]) for w in insults]
    # Each toxic word also stands disguised, with a letter put in at any place.
    letters = np.random.default_rng(1)
    examples += [(w[:at] + chr(97 + letters.integers(26)) + w[at:], bad[w] / len(w) / 2)
                 for w in insults for at in range(1, len(w))]

    def fit(clean_marks: list[str]) -> ToxicityModel:
        marks = insults[:landmarks // 2]
        marks += clean_marks[:landmarks - len(marks)]
        values, vectors = np.linalg.eigh(kernel_with(marks, marks))
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        x = kernel_with([w for w, _ in examples] + list(good), marks) @ whiten
        y = np.repeat([1.0, -1.0], [len(examples), len(good)])
        # A word weighs as much as the documents it stands for.
        weight = cost * np.array([c for _, c in examples] + list(good.values()))
        w = whiten @ linear_svm(x, y, weight)
        which, code, part = subsequences(marks)
        return ToxicityModel(np.bincount(code, part * w[which], minlength=FEATURES)
                             .astype(np.float32))

    first = fit(list(good))

    @F.pandas_udf("word string, value double")
    def worst_word(documents: pd.Series) -> pd.DataFrame:
        def worst(words):
            values = first.word_values(list(words))
            return words[values.argmax()], values.max()
        return pd.DataFrame([worst(words) for words in documents], columns=["word", "value"])

    hard = (sample.where("toxic = 0 and size(words) > 0").select(worst_word("words").alias("worst"))
            .select("worst.*").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
            .join(suspects, "word", "left_anti").orderBy(F.desc("value"), "word").collect())
    ordinary = list(good)
    good |= {r.word: float(r.n) for r in hard}
    model = fit(list(dict.fromkeys([r.word for r in hard[:3 * landmarks // 8]] + ordinary)))

    @F.pandas_udf(DoubleType())
    def worst(documents: pd.Series) -> pd.Series:
        return documents.map(lambda words: min(1.0, model.word_values(list(words)).max(initial=0.0)))

    seen = sample.select(worst("words").alias("value"), "toxic").toPandas()
    slope, intercept = logistic_curve(seen.value.to_numpy(), seen.toxic.to_numpy())
    return ToxicityModel(model.weights, slope, intercept)
