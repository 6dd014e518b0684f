"""Toxicity: a linear text classifier learned from toxic examples and unlabelled text.

Only confirmed toxic texts carry a label.  All other training texts count as
unlabelled: a mixture with a known share (the class prior) of toxic ones.  The
risk of calling clean text toxic is estimated as the risk over unlabelled text
less the prior's share of the risk over toxic text; that difference can't be
negative in truth, so the training step turns round where the estimate is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewatch.session import staged

PREFIXES = (4, 5, 6)
"""A word is known by itself and by its first so many letters, so that new endings are recognised."""

MAX_POSITIVE, MAX_UNLABELLED = 2000, 6000
"""Most training texts of each kind; they are chosen by a hash of doc_id."""

MAX_FEATURES = 4000
"""Most word features that the classifier looks at."""

WORDS = re.compile(r"[^\W\d_]{3,}")


LEVELS = (1, 2, 3)
"""A text has a feature once for each of these counts that its words reach."""


def word_features(word: str) -> tuple[int, ...]:
    parts = {word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)}
    return tuple(zlib.crc32(p.encode()) for p in parts)


def at_level(feature: int, level: int) -> int:
    return (feature + level * 0x9E3779B1) % 2 ** 32


def reached(totals: dict[int, int]) -> list[int]:
    """Sorted features of a text whose words have the given total counts."""
    return sorted(at_level(f, level) for f, n in totals.items() for level in LEVELS if n >= level)


def text_features(text: str) -> np.ndarray:
    """Distinct features of a whole text, hashed to 32 bits and sorted."""
    totals: Counter = Counter()
    for word, n in Counter(WORDS.findall(text.lower())).items():
        for feature in word_features(word):
            totals[feature] += n
    return np.array(reached(totals), dtype=np.int64)


def _sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)


class Classifier:
    """Weights by hashed feature, and a bias."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias

    def scorer(self):
        """A function from text to score in 0..1 that remembers which words matter."""
        weights, known = self.weights, {}

        def score(text: str) -> float:
            totals: Counter = Counter()
            for word, n in Counter(WORDS.findall(text.lower())).items():
                hits = known.get(word)
                if hits is None:
                    if len(known) > 300_000:
                        known.clear()
                    hits = known[word] = tuple(f for f in word_features(word)
                                               if any(at_level(f, level) in weights for level in LEVELS))
                for feature in hits:
                    totals[feature] += n
            z = self.bias + sum(weights.get(f, 0.0) for f in reached(totals))
            return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))

        return score


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
        rate: float = 0.05, sparsity: float = 3e-3) -> Classifier:
    """Minimise the non-negative positive-unlabelled risk with logistic loss and an L1 penalty.

    Texts are given as arrays of their features.  The penalty falls with the root of the number of
    toxic examples, as chance differences do.  Without toxic examples, or without unlabelled
    text, every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    n_pos, n_unl = len(positive), len(unlabelled)
    if not n_pos or not n_unl:
        return Classifier({}, start)
    texts = [*positive, *unlabelled]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names, columns = np.unique(np.concatenate(texts), return_inverse=True)
    is_pos = np.arange(len(texts)) < n_pos
    penalty = sparsity / np.sqrt(n_pos)
    w, bias = np.zeros(len(names)), start
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = bias + _sums(w[columns], rows, len(texts))
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        clean_loss = np.logaddexp(0, z)
        clean_risk = clean_loss[~is_pos].mean() - prior * clean_loss[is_pos].mean()
        if clean_risk >= 0:
            slope = np.where(is_pos, prior * (p - 1) / n_pos - prior * p / n_pos, p / n_unl)
        else:
            slope = np.where(is_pos, prior * p / n_pos, -p / n_unl)
        grad = np.append(_sums(slope[rows], columns, len(names)), slope.sum())
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        shrink = rate * penalty / (np.sqrt(square[:-1] / (1 - 0.99 ** step)) + 1e-6)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
        bias -= move[-1]
    return Classifier({int(f): float(v) for f, v in zip(names, w, strict=True) if v}, float(bias))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a hash of doc_id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from at most ``MAX_POSITIVE`` toxic and ``MAX_UNLABELLED`` other texts.

    ``labels`` has ``doc_id`` and ``toxic``.  Held-out documents take no part.
    The prior is the share of toxic rows among all other labels.  The cluster
    finds the features whose share among toxic texts differs most from that
    among the others; only those come to the driver.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    positive = known.filter("toxic = 1").select("doc_id").orderBy(*order).limit(MAX_POSITIVE)
    others = docs.filter(~held_out(F.col("doc_id"))).select("doc_id").orderBy(*order).limit(MAX_UNLABELLED)
    chosen = positive.withColumn("pool", F.lit(1)).unionByName(others.withColumn("pool", F.lit(0)))

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t or ""))

    # At most MAX_POSITIVE + MAX_UNLABELLED rows of two integers.
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("doc_id", "pool", features("text").alias("features")), "toxicity-sample")
    sizes = {r["pool"]: r["count"] for r in sample.groupBy("pool").count().collect()}
    n_pos, n_unl = (max(1, sizes.get(pool, 0)) for pool in (1, 0))
    in_pos, in_unl = (F.count_if(F.col("pool") == pool) / n for pool, n in ((1, n_pos), (0, n_unl)))
    spread = F.abs(in_pos - in_unl) / F.sqrt(in_pos / n_pos + in_unl / n_unl + 1 / (n_pos * n_unl))
    telling = np.array([r.feature for r in sample.select("pool", F.explode("features").alias("feature"))
                        .groupBy("feature").agg(spread.alias("spread")).orderBy(F.desc("spread"), "feature")
                        .limit(MAX_FEATURES).collect()], np.int64)

    @F.pandas_udf("array<long>")
    def told(found: pd.Series) -> pd.Series:
        return found.map(lambda f: f[np.isin(f, telling)])

    rows = sample.select("doc_id", "pool", told("features").alias("features")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    pools = {pool: [np.array(r.features, np.int64) for r in rows if r.pool == pool] for pool in (0, 1)}
    return fit(pools[1], pools[0], prior or 0.0)


def with_score(docs: DataFrame, classifier: Classifier, out_col: str = "toxicity") -> DataFrame:
    """Add a score in 0..1 for each whole text, higher for toxic ones; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scored = classifier.scorer()
        for batch in texts:
            yield batch.map(lambda t: scored(t or "")).astype("float64")

    return docs.withColumn(out_col, score("text"))
