"""Weak supervision of text quality: rules vote or abstain, their accuracies are learnt without labels.

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation
estimates how often it votes "bad" on good and on bad texts, and with that the
probability that a text is good, so that a doubtful rule is outvoted by the others.
It runs over the counts of vote patterns, of which there are at most 3 ** rules
whatever the size of the corpus; the documents are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import batches, gram_hashes, mix, split_words
from sluice.session import shared_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
_SEPARATORS = " \t\n\v\f\r"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_recent", "n_capitals", "n_marks")

#: How often a rule is taken to vote "bad" on a good text before the corpus says more.
_SURE, _UNSURE = 0.01, 0.15
#: rule: (measure, what it is divided by, up to where it votes good, from where on bad, doubt); in between, it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.01, 0.1, _SURE),
    "repeated_words": ("n_repeat_words", "n_words", 0.1, 0.4, _SURE),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.05, 0.34, _UNSURE),
    "capitals": ("n_capitals", "word_chars", 0.1, 0.3, _SURE),
    "exclamations": ("n_marks", "n_words", 0.05, 0.3, _UNSURE),
    "word_length": ("word_chars", "n_words", 10.0, 15.0, _UNSURE),
    "variety": ("n_recent", "n_words", 0.6, 0.85, _UNSURE),
}
#: How often a rule is taken to vote "bad" on a bad text: each sees only some of the faults.
_CAUGHT = 0.2
#: What these first guesses weigh, in documents: so many, and a share of the corpus.
_PRIOR, _PRIOR_SHARE = 10, 0.5
#: A word counts as recent if it is also among so many words before it, however long the text is.
_RECENT = 50


def _repeated(grams: np.ndarray, owner: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """For each text, the words that lie in an n-word window found more than once in it."""
    texts = len(first) - 1
    starts = np.flatnonzero(owner[: len(grams)] == owner[n - 1 :]) if len(grams) else np.zeros(0, dtype=np.int64)
    keys = mix(grams[starts] + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(owner) + 1, dtype=bool)
    for k in range(n):
        covered[starts[again] + k] = True
    return np.bincount(owner[covered[:-1]], minlength=texts)


def _recent(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the words that are also among the _RECENT words before them."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    near = (keys[order][1:] == keys[order][:-1]) & (np.diff(order) <= _RECENT)
    return np.bincount(owner[order[1:][near]], minlength=texts)


def measure(texts: list[str | None]) -> pd.DataFrame:
    """The measures of each text; NULL counts as empty."""
    texts = [t or "" for t in texts]
    words = split_words(texts)
    owner = words.owner()
    filled = [[line for line in t.split("\n") if line.strip(_SEPARATORS)] for t in texts]
    data = np.frombuffer(words.raw, dtype=np.uint8)
    capital = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    bounds = np.cumsum([0, *(len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts)])
    return pd.DataFrame(
        {
            "n_words": words.counts(),
            "word_chars": [len(t) - sum(map(t.count, _SEPARATORS)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in filled],
            "n_repeat_words": _repeated(gram_hashes(words.hashes, 3), owner, words.first, 3),
            "n_lines": [len(lines) for lines in filled],
            "n_recent": _recent(words.hashes, owner, len(texts)),
            "n_capitals": np.diff(capital[bounds]),
            "n_marks": [t.count("!") + t.count("?") for t in texts],
        }
    )


def _vote(rule: str) -> Column:
    """1 for good, -1 for bad, 0 to abstain; without words every rule abstains."""
    value, by, good, bad, _ = RULES[rule]
    ratio = F.try_divide(F.col(value), F.col(by))
    return F.when(ratio >= bad, -1).when(ratio <= good, 1).otherwise(0).cast("int")


def learn_posteriors(votes: np.ndarray, counts: np.ndarray, doubts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of good quality for each vote pattern.

    votes: patterns x rules, of 1 (good), -1 (bad) and 0; counts: documents with each pattern;
    doubts: how often each rule is first taken to vote "bad" on a good text. Each round
    weighs the votes by the rules' shares of "bad" votes on good and on bad texts, then
    counts these shares anew. Abstaining says nothing; without votes the probability is 0.5.
    """
    bad, cast = (votes < 0).astype(float), (votes != 0).astype(float)
    prior = _PRIOR + _PRIOR_SHARE * counts.sum()
    wrong, caught, good = doubts, np.full(len(doubts), _CAUGHT), np.full(len(votes), 0.5)
    for _ in range(rounds):
        pull = bad @ np.log(wrong / caught) + (cast - bad) @ np.log((1 - wrong) / (1 - caught))
        before, good = good, 1 / (1 + np.exp(-pull))
        if np.abs(good - before).max(initial=0.0) < 1e-6:
            break
        wrong = ((counts * good) @ bad + prior * doubts) / ((counts * good) @ cast + prior)
        caught = ((counts * (1 - good)) @ bad + prior * _CAUGHT) / ((counts * (1 - good)) @ cast + prior)
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Measure each whole text and estimate the probability that it is of good quality.

    Returns id, five measures, base_failed (under 50 words, or over half of them
    in repeated 3-word windows), kept (p_good >= keep_from and not base_failed),
    p_good and the other measures, one row for each input row; none for an empty
    table. NULL and empty texts fail. The measures are stored once, in the shared
    checkpoint folder.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            out = measure(frame["text"].tolist())
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    kind = source.schema["id"].dataType.simpleString()
    measures = source.mapInPandas(read, f"id {kind}, " + ", ".join(f"{m} long" for m in _MEASURES)).checkpoint()
    voted = measures.withColumns({f"vote_{rule}": _vote(rule) for rule in RULES})
    votes = [f"vote_{rule}" for rule in RULES]
    patterns = voted.groupBy(*votes).count().toPandas()  # at most 3 ** rules rows
    doubts = np.array([doubt for *_, doubt in RULES.values()])
    patterns["p_good"] = learn_posteriors(patterns[votes].to_numpy(), patterns["count"].to_numpy(dtype=float), doubts)
    known = docs.sparkSession.createDataFrame(
        patterns[[*votes, "p_good"]].values.tolist(), ", ".join(f"{v} double" for v in votes) + ", p_good double"
    )
    known = known.select(*(F.col(v).cast("int").alias(v) for v in votes), "p_good")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        voted.join(F.broadcast(known), votes, "left")
        .withColumns({"base_failed": failed, "kept": ~failed & (F.col("p_good") >= keep_from)})
        .select(F.col("id").alias(id_col), *_MEASURES[:5], "base_failed", "kept", "p_good", *_MEASURES[5:])
    )
