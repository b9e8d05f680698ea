"""Toxicity scores learned from confirmed toxic examples plus unlabelled text.

Most toxic documents carry no label, so text without one can't serve as clean.
Non-negative positive-unlabelled learning takes the positives' share out of
the unlabelled risk: with class prior p, positives P and unlabelled text U,

    risk = p * loss(P, 1) + max(0, loss(U, 0) - p * loss(P, 0))

The maximum keeps the clean part of the risk from going below zero, which a
flexible classifier would otherwise reach by learning its examples by heart.

The classifier is a logistic regression on which words, and which beginnings
of words, occur in a text; letters only and without case, so that decoration
such as ``IDIOT!!`` doesn't hide a word.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import Kept, once_per_process

#: Hashed features; the lengths of word beginnings that count as features of their own.
FEATURE_BITS, BEGINNINGS = 20, (5, 7)

#: Only features this many standard errors more frequent in toxic text than at large can raise a score.
MIN_APART = 2.5

words_of = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its longer beginnings."""
    parts = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts)


def text_features(text: str | None) -> set[int]:
    """Features that occur in a text; none for null or a text without letters."""
    return {f for word in set(words_of((text or "").lower())) for f in word_features(word)}


@dataclass
class ToxicityModel:
    """Weights of the features that count, and the weight that every text starts from."""

    weights: dict[int, float]
    bias: float

    def score(self, column: str | Column) -> Column:
        """Probability of toxicity for each text (0 to 1; null counts as empty)."""
        weights, bias, key = self.weights, self.bias, f"toxic {id(self)} {hash(frozenset(self.weights.items()))}"

        def hits_of(word):
            return tuple(f for f in word_features(word) if f in weights)

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            hits = once_per_process(key, lambda: Kept(hits_of))
            out = []
            for text in texts:
                found = set().union(*map(hits.__getitem__, set(words_of((text or "").lower()))))
                out.append(bias + sum(weights[f] for f in sorted(found)))
            return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))), dtype="float64")

        return scored(column)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 3000,
        steps: int = 400, rate: float = 0.05, ridge: float = 0.2) -> ToxicityModel:
    """Minimise the non-negative risk by gradient steps (Adam) over both sets of feature arrays."""
    if not positive or not unlabelled or not 0 < prior < 1:
        p = min(max(prior, 1e-6), 1 - 1e-6)
        return ToxicityModel({}, float(np.log(p / (1 - p))))
    size = 1 << FEATURE_BITS
    seen_p = np.bincount(np.concatenate(positive), minlength=size)
    seen_u = np.bincount(np.concatenate(unlabelled), minlength=size)
    share_p, share_u = (seen_p + 0.5) / (len(positive) + 1), (seen_u + 0.5) / (len(unlabelled) + 1)
    # Standard errors by which a feature is more, or less, frequent in the positives.
    apart = (share_p - share_u) / np.sqrt(share_p / len(positive) + share_u / len(unlabelled))
    apart[seen_p < 3] = 0
    chosen = np.argsort(-apart, kind="stable")[:features]
    chosen = np.sort(chosen[apart[chosen] > MIN_APART])
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(rows):
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        cols = column[np.concatenate(rows)]
        return at[cols >= 0], cols[cols >= 0], len(rows)

    sets = [matrix(positive), matrix(unlabelled)]
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        chance = []
        for at, cols, n in sets:
            z = np.bincount(at, w[cols], minlength=n) + w[-1]
            chance.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        def slope(k, per_row):
            at, cols, n = sets[k]
            return np.append(np.bincount(cols, per_row[at], minlength=len(chosen)), per_row.sum()) / n

        as_toxic, (p, u) = slope(0, chance[0] - 1), chance
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        clean = slope(1, u) - prior * slope(0, p)
        # Below zero, the step goes back up that part of the risk alone.
        grad = prior * as_toxic + clean if clean_risk >= 0 else -clean
        grad[:-1] += ridge / len(positive) * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({int(f): float(x) for f, x in zip(chosen, w) if x}, float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic", positives: int = 4000,
                   unlabelled: int = 12_000) -> ToxicityModel:
    """Fit a model from the documents that ``labels`` marks 1 and from documents at large.

    ``usable`` limits both to rows that may be learned from.  The class prior is
    the share of 1 over all usable labels.  The fit takes at most ``positives``
    and ``unlabelled`` documents, those of the lowest id hash, as hashed
    features.  Null labels are ignored; of an id labelled twice, 1 wins.
    """
    usable = F.lit(True) if usable is None else usable
    marks = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("mark"))
             .where(F.col("id").isNotNull() & F.col("mark").isNotNull())
             .groupBy("id").agg((F.max("mark") > 0).alias("mark")))
    texts = docs.where(usable).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([np.array(sorted(text_features(t)), dtype="<i4").tobytes() for t in text], dtype=object)

    def sample(ids: DataFrame, most: int) -> DataFrame:
        return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(most)

    marked = docs.where(usable).select(F.col(id_column).alias("id")).distinct().join(marks, "id")
    prior = marked.agg(F.avg(F.col("mark").cast("int"))).first()[0] or 0.0
    chosen = (sample(marked.where("mark").select("id"), positives).withColumn("kind", F.lit(1))
              .unionByName(sample(texts.select("id").where("id is not null"), unlabelled).withColumn("kind", F.lit(0))))
    # Each part of the sample is bounded, so it may be broadcast.
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "kind", features("text").alias("x"))
            .collect())
    rows.sort(key=lambda r: (r.id, r.kind, r.x))
    of = lambda kind: [np.frombuffer(r.x, dtype="<i4") for r in rows if r.kind == kind]
    return fit(of(1), of(0), float(prior))
