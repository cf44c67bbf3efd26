"""Group documents that share most of their word shingles, by parity sketches.

Exclusive-or of the hashes of a set gives a sketch in which every element counts
by parity. Two sets' sketches differ in no more places than the sets have elements
that only one of them holds. Cut into as many pieces as similar sets may have
differences, the sketches of similar sets are bound to agree in some pieces:
documents meet where a piece is equal, within bands of set size, and are then
compared exactly.

Where many documents share text, they all meet at the same values. There each is
first compared with a few others only. Documents that are still in different groups
then meet by their rarest shingles, of which similar sets must share one, so that
what all of them have in common brings no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import batches, gram_hashes, mix, split_words
from sluice.operators.components import connected_components
from sluice.session import StoredSteps

SHINGLE_WORDS = 5
#: Documents link from this Jaccard similarity on, as a fraction: 75 of 100.
LINK = (75, 100)
#: Pieces of a sketch that are compared. Sets at the limit agree in about a third of all.
PIECES = 48
#: Smaller sets are compared by single shingles, of which similar ones must share one of the first few.
SMALL = 64
#: Documents at one value of which all pairs are compared; more meet by their rarest shingles.
CROWD = 16
#: Bits of a shingle that choose its place in the table of frequencies.
_TABLE_BITS = 18
#: In crowds, documents meet within pairs of size bands, each this much wider than the one before.
_BAND = 1.05
#: Rows carry whole texts, two of them where they are compared, so fewer go to Python at a time.
_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
#: Parts that equal documents are spread over where they meet their first one.
SALTS = 32


def shingle_sets(texts, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text and then by value: shingles, and where each text's start.

    A text with fewer words than a shingle has one shingle of all its words; one
    without words has none.
    """
    words = split_words(texts, lower=lower)
    owner, counts = words.owner(), words.counts()
    grams = gram_hashes(words.hashes, SHINGLE_WORDS)
    inside = owner[SHINGLE_WORDS - 1 :] == owner[: len(grams)] if len(grams) else np.zeros(0, dtype=bool)
    grams, texts_of = grams[inside], owner[: len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = [gram_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0] for i in short]
    grams = np.concatenate([grams, np.array(whole, dtype=np.uint64)])
    texts_of = np.concatenate([texts_of, short])
    order = np.lexsort((grams, texts_of))
    grams, texts_of = grams[order], texts_of[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (texts_of[1:] != texts_of[:-1])
    return grams[new], np.searchsorted(texts_of[new], np.arange(len(counts) + 1))


def _pieces(grams: np.ndarray, owner: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first PIECES pieces of each text's sketch in its band, as one value each; pieces without shingles are left out.

    A band's sketches have 2 ** (band - 1) pieces, of two to five shingles on average.
    """
    spread = mix(grams + np.uint64(1))
    piece = ((spread >> np.uint64(32)) << band.astype(np.uint64)) >> np.uint64(33)
    used = piece < PIECES
    key = owner[used] * PIECES + piece[used].astype(np.int64)
    order = np.argsort(key, kind="stable")
    key, values = key[order], mix(spread[used] + np.uint64(7))[order]
    if not len(key):
        return np.zeros(0, dtype=np.uint64), key
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    place = (band[used][order][first] * PIECES + key[first] % PIECES).astype(np.uint64)
    return mix(np.bitwise_xor.reduceat(values, first) + place) & ~np.uint64(1), key[first] // PIECES


def sketches(frame: pd.DataFrame) -> pd.DataFrame:
    """Of each text its number of shingles, a 128-bit digest of their set, and the values at which it meets others."""
    grams, first = shingle_sets(frame["text"])
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    filled = np.flatnonzero(sizes)
    one, two = np.zeros(len(sizes), dtype=np.uint64), np.zeros(len(sizes), dtype=np.uint64)
    if len(filled):
        one[filled] = np.bitwise_xor.reduceat(grams, first[filled])
        two[filled] = np.add.reduceat(mix(grams + np.uint64(3)), first[filled])
    # A band holds sizes from one power of two to the next. Partners are at most a third larger, so the lower third
    # of each band also meets the band below.
    band = np.frexp(np.maximum(sizes, 1))[1] - 1
    found = []
    for low in (0, 1):
        meets = (sizes >= SMALL) & (3 * sizes < 4 * (1 << band) if low else True) & (band - low >= np.log2(SMALL))
        rows = meets[owner]
        found.append(_pieces(grams[rows], owner[rows], (band - low)[owner[rows]]))
    # Similar sets of n shingles at most have one of their n // 4 + 1 smallest in common.
    rank = np.arange(len(grams)) - first[:-1][owner]
    few = (3 * sizes < 4 * SMALL)[owner] & (rank <= (sizes // 4)[owner])
    found.append((mix(grams[few]) | np.uint64(1), owner[few]))
    meets, of = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(1, len(sizes)))
    return pd.DataFrame(
        {
            "id": frame["id"].to_numpy(),
            "n_shingles": sizes,
            "one": one.view(np.int64),
            "two": two.view(np.int64),
            "meets": np.split(meets[order].view(np.int64), cuts) if len(sizes) else [],
        }
    )


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by value: pair each document with the two before it at the same value."""
    last = None
    for frame in frames:
        rows = frame if last is None else pd.concat([last, frame])
        seen = len(rows) - len(frame)
        ids, values = rows["id"].to_numpy(), rows["value"].to_numpy()
        for back in (1, 2):
            at = np.arange(max(seen, back), len(rows))
            at = at[values[at] == values[at - back]]
            yield pd.DataFrame({"a": ids[at - back], "b": ids[at], "value": values[at]})
        last = rows.iloc[-2:]


def _following(value: Column, i: Column) -> Column:
    """A value with the start of the two after it, by which documents that also agree there sort together."""
    after = [F.get("meets", (i + k) % F.size("meets")) for k in (1, 2)]
    tail = after[0].bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(F.shiftrightunsigned(after[1], 32))
    return F.struct(value.alias("value"), tail.alias("tail"))


def _frequencies(source: DataFrame) -> np.ndarray:
    """How many of the documents' shingles fall on each place of the table."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _TABLE_BITS, dtype=np.int64)
        for frame in batches(frames):
            grams, _ = shingle_sets(frame["text"])
            total += np.bincount((grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), minlength=len(total))
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "n": total[places]})

    counts = source.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << _TABLE_BITS, dtype=np.int64)
    table[counts["place"].to_numpy(dtype=np.int64)] = counts["n"]
    return table


def rarest(frame: pd.DataFrame, table: np.ndarray) -> pd.DataFrame:
    """The rarest n // 4 + 1 of each text's n shingles, with their rank p; similar sets have one of them in common."""
    grams, first = shingle_sets(frame["text"])
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((grams, table[(grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)], owner))
    rank = np.arange(len(grams)) - first[:-1][owner]
    used = rank <= (sizes // 4)[owner]
    owner = owner[used]
    ids = frame["id"].to_numpy()[owner]
    return pd.DataFrame({"value": grams[order][used].view(np.int64), "id": ids, "n": sizes[owner], "p": rank[used]})


def _several_groups(met: DataFrame) -> DataFrame:
    """Rows at values where documents of different groups meet, with the number there and the most frequent group."""
    counts = met.groupBy("value", "component").agg(F.count("*").alias("k")).groupBy("value")
    counts = counts.agg(F.sum("k").alias("there"), F.count("*").alias("groups"), F.max_by("component", "k").alias("major"))
    return met.join(counts.where("groups > 1").drop("groups"), "value")


def _across_groups(met: DataFrame) -> DataFrame:
    """All pairs of documents from different groups that meet and may be similar by size and rank."""
    a = met.where("component <> major").alias("a")
    same = "a.value = b.value and a.band = b.other and a.other = b.band and a.component <> b.component"
    # What the sets share starts at the first shingle they share, by rank.
    enough = f"{LINK[0] + LINK[1]} * least(a.n - a.p, b.n - b.p) >= {LINK[0]} * (a.n + b.n)"
    pairs = a.join(met.alias("b"), F.expr(f"{same} and {enough}"))
    return pairs.select(F.expr("least(a.id, b.id)").alias("a"), F.expr("greatest(a.id, b.id)").alias("b")).distinct()


def remaining_pairs(known: DataFrame, source: DataFrame, steps: StoredSteps) -> DataFrame:
    """Pairs of documents in different groups that may still link, a < b.

    known: id, n_shingles, meets and component of each document to compare; source: id and
    text; steps stores what is worked out on the way. The pairs are stored, too.
    """
    pieces = known.select("id", F.col("n_shingles").alias("n"), "component", F.explode("meets").alias("value"))
    pieces = steps.store(_several_groups(pieces.where("value & 1 = 0")))
    few = pieces.where(F.col("there") <= CROWD).withColumns({"p": F.lit(0), "band": F.lit(-1), "other": F.lit(-1)})
    small = known.where(3 * F.col("n_shingles") < 4 * SMALL).select("id")
    wanted = small.union(pieces.where(F.col("there") > CROWD).select("id")).distinct()
    shared = source.sparkSession.sparkContext.broadcast(_frequencies(source))

    def rare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            yield rarest(frame, shared.value)

    rows = source.join(wanted, "id").select("id", "text").mapInPandas(rare, "value long, id long, n long, p long")
    rows = steps.store(_several_groups(rows.join(known.select("id", "component"), "id")))
    pairs = _across_groups(rows.where(F.col("there") <= CROWD).withColumns({"band": F.lit(-1), "other": F.lit(-1)}))

    def band(n: Column) -> Column:
        return F.floor(F.log(n) / F.log(F.lit(_BAND))).cast("int")

    n = F.col("n")
    crowd = rows.where(F.col("there") > CROWD).withColumn("band", band(n))
    others = F.sequence(band(n * LINK[0] / LINK[1]) - 1, band(n * LINK[1] / LINK[0]) + 1)
    crowd = crowd.withColumn("other", F.explode(others))
    least = F.floor(F.pow(F.lit(_BAND), "other"))  # the smallest size in the other band
    crowd = crowd.where((LINK[0] + LINK[1]) * (n - F.col("p")) >= LINK[0] * (n + least))
    found = steps.store(pairs.union(_across_groups(crowd)).union(_across_groups(few)).distinct())
    steps.drop(pieces, rows)
    return found


def candidate_pairs(meeting: DataFrame, steps: StoredSteps) -> DataFrame:
    """Pairs of documents to compare, a < b, from each id and the values at which it meets others.

    At each value a document is paired with the most central one there, which has the
    most values in common with others, and with its neighbours in the order of the
    values that follow. So copies of a text find it even if they are less like each
    other, and a value that many documents have doesn't give all their pairs. The pairs
    are stored by steps.
    """
    values = meeting.select("id", F.inline(F.transform("meets", _following)))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    met = steps.store(values.join(common, "value"))
    rank = met.groupBy("id").agg(F.sum(F.floor(F.log2("n") * 8)).alias("rank"))
    central = met.select("id", "value").join(rank, "id").groupBy("value").agg(F.max(F.struct("rank", "id"))["id"].alias("centre"))
    with_centre = met.join(central, "value").select(F.col("centre").alias("a"), F.col("id").alias("b"), "value").where("a <> b")
    ordered = met.select("id", "value", "tail").repartitionByRange("value", "tail", "id").sortWithinPartitions("value", "tail", "id")
    pairs = with_centre.union(ordered.mapInPandas(_neighbours, "a long, b long, value long"))
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    # Odd values stand for single shingles; of the others, similar documents have several.
    found = pairs.agg(F.sum(1 + F.col("value").bitwiseAND(F.lit(1))).alias("weight")).where("weight > 1").select("a", "b")
    found = steps.store(found)
    steps.drop(met)
    return found


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the shingle sets of both texts of each row exactly."""
    for frame in frames:
        for at in range(0, len(frame), 200):
            part = frame.iloc[at : at + 200]
            (one, first), (two, second) = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            shared = np.array(
                [
                    len(np.intersect1d(one[i:j], two[k:m], assume_unique=True))
                    for i, j, k, m in zip(first[:-1], first[1:], second[:-1], second[1:], strict=True)
                ]
            )
            union = np.diff(first) + np.diff(second) - shared
            yield part.loc[(LINK[1] * shared >= LINK[0] * union), ["a", "b"]]


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates that each document is in: id, n_shingles and component_id.

    Two documents link when their sets of 5-word shingles have a Jaccard similarity
    of 0.75 or more; A-Z count as a-z. component_id is the smallest id that links lead
    to, the document's own included. NULL and empty texts link with nothing. Ids have
    to be integers; other columns are left out.

    Documents with equal sets are represented by the first of them.
    """
    steps = StoredSteps(docs.sparkSession, "near_duplicates", _BATCHES)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            yield sketches(frame)

    schema = "id long, n_shingles long, one long, two long, meets array<long>"
    known = steps.store(source.mapInPandas(sketch, schema))
    filled = known.where("n_shingles > 0")
    digest = ["n_shingles", "one", "two"]
    first = filled.groupBy(*digest).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = filled.select("id", *digest, F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
    copies = salted.join(first, [*digest, "salt"]).where("id <> first").select("id", "first")
    copies = steps.store(copies)

    def linked(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(source.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        with_both = with_a.join(source.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return with_both.select("a", "b", "text_a", "text_b").mapInPandas(_linked, "a long, b long")

    distinct = filled.join(copies, "id", "left_anti").select("id", "n_shingles", "meets")
    pairs = candidate_pairs(distinct.select("id", "meets"), steps)
    links = steps.store(linked(pairs))
    steps.drop(pairs)
    groups = connected_components(links).withColumnRenamed("node", "id")
    grouped = distinct.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = steps.store(grouped)
    pairs = remaining_pairs(grouped, source, steps)
    more = steps.store(linked(pairs))
    groups = connected_components(links.union(more)).withColumnRenamed("node", "first")
    steps.drop(grouped, pairs, links, more)
    placed = known.select("id", "n_shingles").join(copies, "id", "left")
    placed = placed.withColumn("first", F.coalesce("first", "id")).join(groups, "first", "left")
    return placed.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
