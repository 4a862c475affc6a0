"""Toxic documents found by a chain of linear classifiers.

Categories are learned in order. Each model sees the words of a document and
the probabilities of the categories before it. While training, those
probabilities come from models that had not seen the document (out of fold),
so that later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.store import bound_batches
from stocktake.session import saved

WORD = re.compile(r"\w+")
#: A word counts as itself and as each of its beginnings of these lengths.
BEGINNINGS = (3, 4, 5, 6)
#: Labelled documents used for training, for each category and label value.
SAMPLE_PER_LABEL = 1500
#: Word features considered for each category.
FEATURES = 600
FOLDS = 3
#: Distinct words a Python worker remembers as seen.
KNOWN_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """``=word`` and its proper beginnings."""
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) > n)]


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 3e-4, steps: int = 150) -> LinearModel:
    """Logistic regression with an L1 penalty, which leaves chance words at zero.

    Without any labels the model gives everything a probability of about zero.
    """
    if not len(labels):
        return LinearModel(np.zeros(features.shape[1], features.dtype), -np.inf)
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    labels = labels.astype(x.dtype)
    weight = np.where(labels > 0, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())).astype(x.dtype)
    # The largest curvature, by power iteration, bounds the step.
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(15):
        v = x.T @ (weight * (x @ v))
        norm = float(np.linalg.norm(v)) or 1.0
        v = v / norm
    step = 3.5 / norm
    w = ahead = np.zeros(x.shape[1], x.dtype)
    pace = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels
        moved = ahead - step * (x.T @ (weight * error))
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = moved + (pace - 1) / faster * (moved - w)
        w, pace = moved, faster
    return LinearModel(w[:-1], float(w[-1]))


@dataclass
class ToxicityChain:
    """Fitted models by category, in order, over a common list of features."""

    features: dict[str, int]
    models: dict[str, LinearModel]

    def presence(self, texts: Iterator[str | None]) -> np.ndarray:
        """Which features each text holds, over the whole text."""
        seen: dict[str, tuple[int, ...]] = {}
        found = []
        starts = {feature.lstrip("=")[:3] for feature in self.features}
        known: set[str] = set()
        for text in texts:
            words = set(WORD.findall((text or "").lower()))
            for word in words - known:
                if word[:3] not in starts:
                    continue
                hits = tuple(self.features[f] for f in word_features(word) if f in self.features)
                if hits:
                    seen[word] = hits
            known |= words
            if len(known) > KNOWN_WORDS:
                known = set()
            found.append({i for word in words & seen.keys() for i in seen[word]})
        rows = np.zeros((len(found), len(self.features)), np.float32)
        for row, hits in zip(rows, found):
            row[list(hits)] = 1
        return rows

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """One column per category."""
        for model in self.models.values():
            rows = np.hstack([rows, model.probability(rows)[:, None]])
        return rows[:, len(self.features):]

    def score(self, text: Column) -> Column:
        """The probability of every category as an array, in order."""
        @F.pandas_udf("array<double>")
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                parts = [self.probabilities(self.presence(batch.iloc[i:i + 1000])) for i in range(0, len(batch), 1000)]
                yield pd.Series([list(map(float, row)) for part in parts for row in part], index=batch.index, dtype=object)

        return judge(text)


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
                id_col: str = "doc_id", text_col: str = "text") -> ToxicityChain:
    """Learns the 0/1 columns ``categories`` of ``labels`` in the given order.

    Trains on at most ``SAMPLE_PER_LABEL`` documents for each value of each
    category, chosen by a hash of their id. A null label says nothing about
    its category, but the row's other labels count. Rows without an id are
    left out. Of several labels for one id the largest counts. A category
    without labelled documents has a probability of about zero everywhere.
    """
    bound_batches(docs.sparkSession)
    usable = (labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(*(F.max(F.col(c).cast("int")).alias(c) for c in categories)))
    chosen = None
    for name in categories:
        for value in (0, 1):
            part = usable.filter(F.col(name) == value).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_LABEL)
            chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most SAMPLE_PER_LABEL rows for each label value.
    sample = saved(texts.join(F.broadcast(chosen.distinct()), "id").dropDuplicates(["id"]), "toxicity-sample")
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All documents with a feature, then those with a known label in each category, then those that carry it.
        totals = [Counter() for _ in range(1 + 2 * len(categories))]
        for batch in batches:
            for text, *marks in zip(*(column.to_pylist() for column in batch.columns)):
                features = {f for word in set(WORD.findall((text or "").lower())) for f in word_features(word)}
                for total, mark in zip(totals, (1, *(m is not None for m in marks), *marks)):
                    if mark:
                        total.update(features)
        names = list(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array(map(total.__getitem__, names), pa.int64()) for total in totals)],
            ["feature", "n", *known, *places])

    known, places = ([f"{kind}{i}" for i in range(len(categories))] for kind in ("known", "n"))
    counts = (sample.select("text", *categories)
              .mapInArrow(count, "feature string, n long, " + ", ".join(f"{p} long" for p in known + places))
              .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *known, *places))).filter("n >= 5"))
    counts = saved(counts, "toxicity-words")
    sizes = sample.agg(*(F.count(c) for c in categories), *(F.sum(c) for c in categories)).first()
    features: dict[str, int] = {}
    for n, place, size, positive in zip(known, places, sizes, sizes[len(categories):]):
        # How far the label's share among documents with the word is from its usual share, in standard errors.
        share = (positive or 0) / max(1, size)
        strength = F.abs(F.col(place) - F.col(n) * share) / F.sqrt(F.col(n) * max(share * (1 - share), 1e-9))
        for row in counts.filter(F.col(n) > 0).orderBy(strength.desc(), "feature").limit(FEATURES).collect():
            features.setdefault(row["feature"], len(features))

    chain = ToxicityChain(features, {})

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = chain.presence(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.packbits(row > 0).tobytes() for row in rows], pa.binary()), *batch.columns[1:]],
                ["present", "fold", *categories])

    rows = sample.select("text", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(FOLDS)).alias("fold"), *categories).mapInArrow(
        present, "present binary, fold long, " + ", ".join(f"`{c}` int" for c in categories)).toPandas()
    x = np.unpackbits(np.frombuffer(b"".join(map(bytes, rows["present"])), np.uint8).reshape(len(rows), -1), axis=1,
                      count=len(features)).astype(np.float32) if len(rows) and features else np.zeros((len(rows), len(features)), np.float32)
    fold = rows["fold"].to_numpy()
    for name in categories:
        y = rows[name].to_numpy(float)
        labelled = ~np.isnan(y)
        chain.models[name] = fit_linear(x[labelled], y[labelled])
        if name != categories[-1]:
            unseen = np.zeros(len(y), np.float32)
            for part in range(FOLDS):
                others = labelled & (fold != part)
                unseen[fold == part] = fit_linear(x[others], y[others]).probability(x[fold == part])
            x = np.hstack([x, unseen[:, None]])
    return chain


def toxic_documents(docs: DataFrame, chain: ToxicityChain, category: str = "toxic", threshold: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, <category>_probability for every category, toxic)`` per row of ``docs``.

    Whole texts are judged; a null text counts as empty. Repeated rows keep
    their rows, and other columns are not read.
    """
    names = list(chain.models)
    scored = docs.select(id_col, chain.score(F.col(text_col)).alias("scores"))
    return scored.select(id_col, *(F.col("scores")[i].alias(f"{name}_probability") for i, name in enumerate(names)),
                         (F.col("scores")[names.index(category)] >= threshold).alias("toxic"))


def without_toxic(docs: DataFrame, chain: ToxicityChain, category: str = "toxic", threshold: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is not toxic."""
    return docs.filter(chain.score(docs[text_col])[list(chain.models).index(category)] < threshold)
