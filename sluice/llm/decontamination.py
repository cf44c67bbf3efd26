"""Find copies of benchmark items in training documents, edited ones included.

Short word n-grams of the items are looked up in every document. Where a stretch
of a document holds several of an item's, a Smith-Waterman alignment of words
scores how much of the item is there, whatever was replaced, added or left out in
between. Pairs whose words alone rule out the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import batches, gram_hashes, split_words
from sluice.session import shared_dir

SEED_WORDS = 3
#: Different n-grams of an item that a stretch has to hold, or all if the item has fewer.
MIN_SEEDS = 2
#: Share of an item's best possible alignment score from which a document counts as a copy.
MIN_SCORE = 0.5
_MATCH, _MISMATCH, _GAP = 2.0, -1.0, 1.0
#: Bits of the filter that keeps most n-grams from being shuffled; it works for any number of items, if less well.
_FILTER_BITS = 22


def align(passage: np.ndarray, item: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of the item's alignment with itself."""
    if not len(passage) or not len(item):
        return 0.0
    slope = np.arange(len(passage) + 1) * _GAP
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - _GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, _MATCH, _MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope  # words of the passage that the item lacks
        best = max(best, float(row.max()))
    return best / (_MATCH * len(item))


def most(passage: np.ndarray, item: np.ndarray) -> float:
    """The score that align can't exceed: each of the item's words that the passage has is taken to match."""
    if not len(passage) or not len(item):
        return 0.0
    total = np.cumsum(np.where(np.isin(item, passage), _MATCH, -min(_GAP, -_MISMATCH)))
    before = np.minimum.accumulate(np.concatenate([[0.0], total[:-1]]))
    return max(0.0, float((total - before).max())) / (_MATCH * len(item))


def _seeds(frame: pd.DataFrame) -> tuple:
    """Words of a batch, its n-grams within a text, and the place of each n-gram's first word."""
    words = split_words(frame["text"], lower=True)
    owner, grams = words.owner(), gram_hashes(words.hashes, SEED_WORDS)
    at = np.flatnonzero(owner[SEED_WORDS - 1 :] == owner[: len(grams)]) if len(grams) else np.zeros(0, dtype=np.int64)
    return words, grams[at], at


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a copy of: id, item id, score (min_score to 1).

    A-Z count as a-z. Documents without copies have no row; NULL and empty texts
    and items under SEED_WORDS words match nothing. Rows of an item id that occurs
    more than once are tried one by one, and the best score counts.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    item_type = items.schema["item"].dataType.simpleString()

    def read_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            words, grams, at = _seeds(frame)
            cuts = words.first[1:-1]
            yield pd.DataFrame(
                {
                    "item": frame["item"],
                    "item_words": [w.tobytes() for w in np.split(words.hashes, cuts)],
                    "seeds": [np.unique(g).astype(np.int64) for g in np.split(grams, np.searchsorted(at, cuts))],
                }
            )

    schema = f"item {item_type}, item_words binary, seeds array<long>"
    items = items.mapInPandas(read_items, schema).withColumn("copy", F.xxhash64("item_words")).checkpoint()
    least = F.least(F.size("seeds"), F.lit(MIN_SEEDS))
    seeds = items.select("item", "copy", least.alias("least"), F.explode("seeds").alias("seed")).distinct()
    low = F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1)
    used = seeds.select(low.cast("int").alias("bit")).distinct().toPandas()["bit"]  # at most 2 ** _FILTER_BITS
    longest = (items.agg(F.max(F.octet_length("item_words"))).first()[0] or 0) // 8
    fewest = seeds.agg(F.min("least")).first()[0] or MIN_SEEDS
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[used.to_numpy(dtype=np.int64)] = True
    shared = spark.sparkContext.broadcast(np.packbits(seen))

    def read_docs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(shared.value).astype(bool)
        for frame in batches(frames):
            words, grams, at = _seeds(frame)
            hit = seen[grams & np.uint64((1 << _FILTER_BITS) - 1)]
            grams, at = grams[hit], at[hit]
            if not len(at):
                continue
            owner = words.owner()[at]
            cuts = np.flatnonzero((np.diff(at) > longest) | (np.diff(owner) > 0)) + 1
            rows = []
            for lo, hi in zip([0, *cuts], [*cuts, len(at)], strict=True):
                if hi - lo < fewest:
                    continue
                start = max(words.first[owner[lo]], at[lo] - longest)
                end = min(words.first[owner[lo] + 1], at[hi - 1] + SEED_WORDS + longest)
                found = np.unique(grams[lo:hi]).astype(np.int64)
                rows.append((frame["id"].iloc[owner[lo]], int(at[lo]), words.hashes[start:end].tobytes(), found))
            yield pd.DataFrame(rows, columns=["id", "place", "passage", "seeds"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    id_type = source.schema["id"].dataType.simpleString()
    passages = source.mapInPandas(read_docs, f"id {id_type}, place long, passage binary, seeds array<long>")
    passages = passages.withColumn("key", F.xxhash64("id", "place", "passage")).checkpoint()

    hits = passages.select("id", "key", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds, "seed").groupBy("id", "key", "item", "copy", "least").agg(F.count("*").alias("n"))
    pairs = pairs.where(F.col("n") >= F.col("least")).select("id", "key", "item", "copy")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = zip(frame["passage"], frame["item_words"], strict=True)
            both = ((np.frombuffer(p, dtype=np.uint64), np.frombuffer(i, dtype=np.uint64)) for p, i in both)
            yield frame[["id", "item"]].assign(score=[align(p, i) if most(p, i) >= min_score else 0.0 for p, i in both])

    scored = (
        pairs.join(passages.select("id", "key", "passage"), ["id", "key"])
        .join(items.select("item", "copy", "item_words").distinct(), ["item", "copy"])
        .select("id", "item", "passage", "item_words")
        .mapInPandas(score, f"id {id_type}, item {item_type}, score double")
    )
    best = scored.where(F.col("score") >= min_score).groupBy("id", "item").agg(F.max("score").alias("score"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score")
