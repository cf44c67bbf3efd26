"""Fingerprints of documents from the words that follow common ones.

Common words such as "the" or "of" are spread evenly over running text, but rare in
menus, lists and notices. Each of them anchors a chain of the next content words; the
set of a text's chains is its fingerprint. Most chains of an edited copy stay the same,
whatever was put in, taken out or moved, so the Jaccard similarity of two sets tells
how much of their texts is shared.

All functions are column expressions of Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = tuple(
    (
        "a an and are as at be by for from had has have he her his in is it not of on or she that the their they this to was we"
        " were which will with you "
        "au aux avec ce ces cette dans des du elle est et il je la le les leur mais ne nous ont ou par pas pour qui que sa se son"
        " sont sur une vous "
        "auch auf aus bei bin das dass dem den der die ein eine einem einen einer es für hat ich im ist mit nach nicht oder sich"
        " sie sind und von war wie wir zu zum zur "
        "al como con del el ella en era esta este ha las lo los más muy no o para pero por su sus también un una y"
    ).split()
)
#: Content words in a chain.
CHAIN = 3
#: Of other words one in so many is an anchor, too, so that languages and lists without common words have chains.
ALSO = 8
#: Fingerprints less alike than this count as unlike; their sets need not be compared.
LEAST = 0.1
_MARK = "\x01"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out once however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def signatures(text: Column) -> Column:
    """The sorted distinct chains of a text, as 32-bit hashes (array<int>).

    Words are runs of letters and digits in lower case. A text's first content words are
    a chain as well. A text without words has one chain, the text itself; NULL and empty
    texts have none.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    marked = F.transform(
        words,
        lambda w: F.when(w.isin(*COMMON_WORDS), F.lit(_MARK))
        .when(F.crc32(w.cast("binary")) % ALSO == 0, F.concat(F.lit(f"{_MARK} "), w))
        .otherwise(w),
    )
    runs = F.array_remove(F.split(F.array_join(marked, " "), f" ?{_MARK}[ {_MARK}]*"), "")

    def chains(run: Column) -> Column:
        def chain(first: Column, i: Column) -> Column:
            # No run is empty, so the next ones hold all further words of the chain.
            after = [F.get(run, i + k) for k in range(1, CHAIN)]
            return F.hash(F.substring_index(F.concat_ws(" ", first, *after), " ", CHAIN))

        return F.transform(run, chain)

    found = _let(runs, lambda run: F.when(F.size(run) > 0, chains(run)).when(text != "", F.array(F.hash(text))))
    return F.sort_array(F.array_distinct(F.coalesce(found, F.array().cast("array<int>"))))


def fingerprint(found: Column) -> Column:
    """Signatures as text: numbers joined by spaces. parse_fingerprint reads it back."""
    return F.array_join(found.cast("array<string>"), " ")


def parse_fingerprint(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "").cast("array<int>")


def length_partition(found: Column, least: float = LEAST) -> Column:
    """The partition of a set by its length. Sets as alike as least are in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1))) / F.lit(-math.log(least))).cast("int")


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """Jaccard similarity of two sets of signatures; 0 if it is under least, 1 for two empty sets.

    The lengths alone bound it from above: by their partitions, then by their ratio. Only
    sets that this doesn't rule out are compared.
    """
    one, two = F.size(a), F.size(b)
    near = F.abs(length_partition(a, least) - length_partition(b, least)) <= 1
    possible = near & (F.least(one, two) >= least * F.greatest(one, two))

    def compared(shared: Column) -> Column:
        score = shared / (one + two - shared)
        return F.when(score >= least, score)

    found = F.when(one + two == 0, F.lit(1.0)).when(possible, _let(F.size(F.array_intersect(a, b)), compared))
    return F.coalesce(found, F.lit(0.0))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with their signatures and fingerprint; columns of these names are replaced."""
    marked = docs.withColumn("signatures", signatures(F.col(text_col)))
    return marked.withColumn("fingerprint", fingerprint(F.col("signatures")))
