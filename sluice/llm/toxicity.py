"""Score texts for toxicity with a sparse linear model learnt online.

Features are the words of a text, its word pairs and its pairs with one word
between them, hashed into a fixed number of coordinates. FTRL-proximal gives
each coordinate a learning rate of its own and sets those without clear evidence
to exactly zero, so the model that the executors get is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import BASE, batches, mix, split_words

BITS = 20
#: Texts count as toxic from this score on.
CUT = 0.7
#: Labelled documents that the model is fitted on, at most; drawn by a hash of their id.
MAX_TRAINING_DOCS = 20_000


def _features(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of words, pairs and skip pairs, each with the text it is in."""
    found = [(hashes, owner)]
    for gap in (1, 2):
        inside = owner[gap:] == owner[:-gap]
        pair = hashes[:-gap] * np.uint64(BASE + 2 * gap) + hashes[gap:]
        found.append((mix(pair[inside]), owner[gap:][inside]))
    return np.concatenate([h >> np.uint64(64 - BITS) for h, _ in found]).astype(np.int64), np.concatenate([o for _, o in found])


def _fit(docs: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float, passes: int) -> np.ndarray:
    """FTRL-proximal over the documents in order; docs: the distinct coordinates of each. The last coordinate is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    for _ in range(passes):
        for at, label in zip(docs, labels, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    model = weights(slice(None))
    # The bias is set anew, so that the score CUT lies midway between both classes of the training documents.
    sums = np.array([model[at[:-1]].sum() for at in docs])
    order = np.argsort(sums, kind="stable")
    wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1, -1))])  # if all up to here count as clean
    best = np.flatnonzero(wrong == wrong.min())
    if 0 < best[-1] < len(docs):
        model[-1] = np.log(CUT / (1 - CUT)) - (sums[order[best[-1] - 1]] + sums[order[best[-1]]]) / 2
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = MAX_TRAINING_DOCS,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
    passes: int = 3,
) -> np.ndarray:
    """Weights of each coordinate, and last the bias; mostly zeros.

    Only documents with a label of 0 or 1 and a text take part; of more than
    max_docs, those with the smallest hash of their id. The model learns in one
    task, from a number of rows that max_docs bounds. Without any it is all zeros.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            words = split_words(frame["text"], lower=True)
            at, owner = _features(words.hashes, words.owner())
            keys = np.unique(owner << BITS | at)
            cuts = np.searchsorted(keys >> BITS, np.arange(1, len(frame)))
            parts = [p.astype(np.int32).tobytes() for p in np.split(keys & ((1 << BITS) - 1), cuts)]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "features": parts})

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(mix(frame["id"].map(hash).to_numpy(dtype=np.int64).astype(np.uint64)), kind="stable")
        rows = [np.append(np.frombuffer(frame["features"].iloc[i], dtype=np.int32), np.int32(1 << BITS)) for i in order]
        w = _fit(rows, frame["label"].to_numpy()[order], alpha, beta, l1, l2, passes)
        at = np.flatnonzero(w)
        return pd.DataFrame({"at": at, "weight": w[at]})

    joined = source.join(F.broadcast(drawn), "id")
    rows = joined.mapInPandas(hashed, f"id {source.schema['id'].dataType.simpleString()}, label int, features binary")
    found = rows.withColumn("model", F.lit(0)).groupBy("model").applyInPandas(learn, "at long, weight double").toPandas()
    model = np.zeros((1 << BITS) + 1)
    model[found["at"].to_numpy(dtype=np.int64)] = found["weight"]
    return model


def toxicity_scorer(spark: SparkSession, model: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to its scores: 0 to 1, higher for more toxic.

    Each feature counts once in a text, however often it occurs. NULL and empty
    texts get the model's bias as their score.
    """
    at = np.flatnonzero(model[:-1])
    shared = spark.sparkContext.broadcast((at, model[at], float(model[-1])))  # at most 2 ** BITS weights

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, weight, bias = shared.value
        dense = np.zeros(1 << BITS)
        dense[at] = weight
        for text in texts:
            out = [np.zeros(0)]
            for frame in batches([text.to_frame("text")]):
                words = split_words(frame["text"], lower=True)
                found, owner = _features(words.hashes, words.owner())
                used = dense[found] != 0
                keys = np.unique(owner[used] << BITS | found[used])
                total = np.bincount(keys >> BITS, weights=dense[keys & ((1 << BITS) - 1)], minlength=len(frame)) + bias
                out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pd.Series(np.concatenate(out))

    return F.pandas_udf(score, "double")
