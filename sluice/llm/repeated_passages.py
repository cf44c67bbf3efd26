"""Remove passages that an earlier document already has, wherever they stand.

A passage is a window of 50 consecutive words. Each window has an anchor, the
smallest hash among the 25-word blocks in it, so equal windows have equal anchors.
Only stretches whose anchor occurs in several documents go on to the shard of
that anchor, where the documents stream through a compressed index of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.fm_index import BlockIndex
from sluice.llm.words import batches, gram_hashes, split_words
from sluice.session import shared_dir

WINDOW = 50
_BLOCK = WINDOW // 2
#: Windows that one index holds, or those of one anchor if they are more.
_INDEX_WINDOWS = 500_000


def _anchors(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window inside a text: where it starts in the batch, in its text, its text and its anchor; and all blocks."""
    words = split_words(texts)
    owner, blocks = words.owner(), gram_hashes(words.hashes, _BLOCK)
    if len(owner) < WINDOW:
        return *np.zeros((4, 0), dtype=np.int64), blocks
    width, least = 1, blocks
    while width < _BLOCK + 1:  # the minimum over doubling, then overlapping, ranges
        step = min(width, _BLOCK + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero(owner[: len(least)] == owner[WINDOW - 1 :])
    return at, at - words.first[owner[at]], owner[at], least[at].view(np.int64), blocks


def _several_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of distinct rows sorted by anchor and id, those whose anchor has several ids.

    The first and the last row always stay, as other tasks may hold more ids of their anchors.
    """
    held, matched = None, True
    for frame in frames:
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if len(rows):
            anchor = rows["anchor"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            before = np.concatenate([[matched], same])
            yield rows[:-1][before[:-1] | same]
            held, matched = rows[-1:], before[-1]
    if held is not None:
        yield held


def _covered(rows: pd.DataFrame) -> pd.DataFrame:
    """Stream the stretches of a shard through its index: runs of words that a smaller id has in a window."""
    sizes = rows["blocks"].str.len().to_numpy() // 8
    names = np.frombuffer(b"".join(rows["blocks"]), dtype=np.uint32).reshape(-1, 2)
    stretch = np.repeat(np.arange(len(rows)), sizes)
    ids = rows["id"].to_numpy()[stretch]
    place = np.arange(len(names)) - (np.cumsum(sizes) - sizes)[stretch] + rows["place"].to_numpy()[stretch]
    index = BlockIndex(names[:, 0], names[:, 1], ids)
    hit = np.flatnonzero(index.least_owners(names[:, 0], names[:, 1]) < ids)
    if not len(hit):
        return pd.DataFrame({"id": ids[:0], "span": ids[:0]})
    new = (np.diff(hit) != 1) | (np.diff(stretch[hit]) != 0)
    first, last = hit[np.concatenate([[True], new])], hit[np.concatenate([new, [True]])]
    return pd.DataFrame({"id": ids[first], "span": place[first] << 32 | place[last] + WINDOW})


def _through_indexes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut rows sorted by anchor into shards, between two anchors."""
    held, windows = [], 0
    for frame in frames:
        held.append(frame)
        windows += int(frame["blocks"].str.len().sum()) // 8
        if windows >= _INDEX_WINDOWS:
            rows = pd.concat(held, ignore_index=True)
            end = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))
            if end:
                yield _covered(rows[:end].reset_index(drop=True))
                held = [rows[end:]]
                windows = int(rows["blocks"][end:].str.len().sum()) // 8
    if windows:
        yield _covered(pd.concat(held, ignore_index=True))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with words in a window that also starts in a document with a smaller id: id and spans.

    spans lists runs of such words, counted from 0, as start << 32 | end, end exclusive;
    they may overlap.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            _, _, owner, anchor, _ = _anchors(frame["text"])
            order = np.lexsort((anchor, owner))
            owner, anchor = owner[order], anchor[order]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            yield pd.DataFrame({"anchor": anchor[new], "id": frame["id"].to_numpy()[owner[new]]})

    def stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            at, place, owner, anchor, blocks = _anchors(frame["text"])
            wanted = [np.isin(anchor[i:j], a) for i, j, a in zip(*_bounds(owner, len(frame)), frame["anchors"], strict=True)]
            used = np.flatnonzero(np.concatenate(wanted))
            if len(used):
                at, place, owner, anchor = at[used], place[used], owner[used], anchor[used]
                cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(anchor) != 0) | (np.diff(owner) != 0)) + 1
                start = np.concatenate([[0], cut])
                names = np.column_stack([blocks[at], blocks[at + _BLOCK]]).astype(np.uint32).tobytes()
                ends = np.append(cut, len(at))
                yield pd.DataFrame(
                    {
                        "anchor": anchor[start],
                        "id": frame["id"].to_numpy()[owner[start]],
                        "place": place[start],
                        "blocks": [names[8 * i : 8 * j] for i, j in zip(start, ends, strict=True)],
                    }
                )

    rows = source.mapInPandas(anchor_rows, "anchor long, id long")
    met = rows.repartitionByRange("anchor", "id").sortWithinPartitions("anchor", "id")
    shared = met.mapInPandas(_several_ids, "anchor long, id long").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    found = source.join(shared, "id").select("id", "text", "anchors")
    found = found.mapInPandas(stretches, "anchor long, id long, place long, blocks binary")
    spans = found.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_through_indexes, "id long, span long")
    return spans.groupBy("id").agg(F.collect_list("span").alias("spans"))


def _bounds(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of each text start and end."""
    edges = np.searchsorted(owner, np.arange(texts + 1))
    return edges[:-1], edges[1:]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words that a passage in an earlier one covers: id, n_words, n_removed, kept_text.

    A passage is 50 words; the one in the document with the smallest id stays. All are
    judged on the input. Kept words are joined by one space; NULL and empty texts have
    none. Ids have to be integers and differ; other columns are left out.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, chars=4_000_000):
            out = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()  # at the same white space as everywhere here
                n = len(words)
                if spans is not None:
                    depth = np.zeros(n + 1, dtype=np.int64)
                    np.add.at(depth, spans >> 32, 1)
                    np.add.at(depth, spans & 0xFFFFFFFF, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                out.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            n_words, n_removed, kept = zip(*out, strict=True)
            yield pd.DataFrame({"id": frame["id"], "n_words": n_words, "n_removed": n_removed, "kept_text": kept})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = source.join(repeated_spans(docs, id_col, text_col), "id", "left").select("id", "text", "spans")
    return rows.mapInPandas(cut, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
