"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Byte-pair encoding has one last token for every prefix of a word, and that token
depends on the prefix alone. The new words of a batch are therefore walked in
sorted order, as the depth-first order of their trie: the states of a prefix
that two words share are computed once. No merge loop runs over a word. An automaton of
all tokens tells which of them end at each letter.

The vocabulary is a word-level one: text is folded to lower case, white space is
dropped, and the last character of a word carries a mark of its own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import batches

VOCABULARY = "word_bpe_49k.json"
_NEVER = 1 << 60
#: Stands for the mark of a word's end; no letter of a word looks like it.
_END = "\n"
#: Pairs of tokens whose check is kept.
_MAX_PAIRS = 250_000
_CHUNK = regex.compile(r"[^\x20\x09-\x0D]+")
#: str.split() takes these for white space, too.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _chunks(text: str) -> list[str]:
    """Parts of a text between white space."""
    return _CHUNK.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return {b: chr(next(others)) for b in range(256) if b not in plain}


class WordEncoder:
    """Encodes pieces of words; keeps the results of at most max_words different words.

    Once there are more, only those that came up in several batches stay.
    """

    def __init__(self, spec: dict, max_words: int = 200_000):
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: t for t, i in (self.ids | self.special).items()}
        self.text = [texts.get(i, "") for i in range(max(texts) + 1)]
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = _byte_letters()
        self._max_words = max_words
        # A space, which no word has, goes before special tokens.
        self._own = {f" {t}": array("I", [i]).tobytes() for t, i in self.special.items()}
        self._words = dict(self._own)  # the ids of each word
        self._again: set[str] = set()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(merges)}
        made: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(merges):
            made.setdefault(self.ids[a + b], (self.ids[a], self.ids[b], r))
        # Along a token's edge: the parts that lie there while it is built, each with the rank of the merge that ends it.
        self._left: dict[int, list[tuple[int, int]]] = {}
        self._right: dict[int, list[tuple[int, int]]] = {}
        for i in self.ids.values():
            for side, edges in ((0, self._left), (1, self._right)):
                part, until, edge = i, _NEVER, []
                while True:
                    edge.append((part, until))
                    if part not in made:
                        break
                    until, part = made[part][2], made[part][side]
                edges[i] = edge
        # Tokens that their own text encodes to; others are never the result of a merge.
        self._endings = ahocorasick.Automaton()
        self._lengths = [0] * (max(self.ids.values()) + 1)  # the mark of a word's end counts as a letter
        for t, i in self.ids.items():
            if i not in made or self._fits(*made[i][:2], below=made[i][2]):
                text = t.replace(self.end, _END)
                self._lengths[i] = len(text)
                self._endings.add_word(text, i)
        self._endings.make_automaton()
        self._fit: dict[int, bool] = {}

    def _fits(self, left: int, right: int, below: int = _NEVER) -> bool:
        """Whether no merge of a rank under below joins the end of left with the start of right."""
        for a, a_until in self._right[left]:
            for b, b_until in self._left[right]:
                r = self._rank.get((a, b))
                # On equal rank the merge further left comes first.
                if r is not None and r < below and r < a_until and r <= b_until:
                    return False
        return True

    def _encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word's tokens; words in sorted order share the states of their prefixes."""
        if not words:
            return
        fit, lengths = self._fit, self._lengths
        last: list[int] = []  # the last token of each prefix of the current word, but for the whole word
        at, start, size, done = 0, -1, len(words[0]), 0  # start: the place before the word
        # Tokens that end at a letter come longest first. None reaches over the mark between two words.
        for end, token in self._endings.iter(_END.join(words) + _END):
            prefix = end - start
            if prefix <= done or prefix == size:
                continue
            before = prefix - lengths[token]
            if before:
                pair = last[before - 1] << 32 | token
                try:
                    if not fit[pair]:
                        continue
                except KeyError:
                    if len(fit) > _MAX_PAIRS:
                        fit.clear()
                    fit[pair] = self._fits(last[before - 1], token)
                    if not fit[pair]:
                        continue
            last.append(token)
            done = prefix
            if prefix > size:
                tokens = [token]
                while before:
                    token = last[before - 1]
                    tokens.append(token)
                    before -= lengths[token]
                tokens.reverse()
                yield array("I", tokens).tobytes()
                at += 1
                if at == len(words):
                    return
                word, following = words[at - 1], words[at]
                start, size, done, most = end, len(following), 0, min(size, len(following)) - 1
                while done < most and word[done] == following[done]:
                    done += 1
                del last[done:]

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without separators, all their new pieces in one walk."""
        pieces = {}
        for chunk in chunks:
            normal = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
            # A capital sigma at a word's end becomes a plain small one here, unlike in str.lower().
            normal = normal.replace("Σ", "σ").lower()
            pieces[chunk] = [normal] if normal.isalpha() else self._pieces.findall(normal)
        spelled = {
            p: p if p.isascii() and p.isprintable() else p.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
            for p in set(chain.from_iterable(pieces.values()))
        }
        order = sorted(spelled, key=spelled.get)
        known = dict(zip(order, self._encode_sorted([spelled[p] for p in order]), strict=True))
        for chunk, found in pieces.items():
            self._words[chunk] = known[found[0]] if len(found) == 1 else b"".join([known[piece] for piece in found])

    def forget(self) -> None:
        """Keep only words that came up again, or none if these are too many as well."""
        kept = self._again if len(self._again) < self._max_words // 2 else ()
        self._words = {w: self._words[w] for w in kept} | self._own
        self._again = set()

    def decode(self, ids: bytes) -> str:
        """The text of ids, given as encode_batch returns them."""
        return " ".join(map(self.text.__getitem__, memoryview(ids).cast("I")))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            text = text or ""
            parts, at = [], 0
            if "<" in text:
                for m in self._special.finditer(text):
                    parts += [*_chunks(text[at : m.start()]), f" {m[0]}"]
                    at = m.end()
            parts += _chunks(text[at:] if at else text)
            split.append(parts)
        words = set().union(*split)
        new = words.difference(self._words)
        if len(self._words) + len(new) > self._max_words:
            self.forget()
            new = words.difference(self._words)
        self._again |= words - new - self._own.keys()
        self._learn(new)
        return [b"".join(map(self._words.__getitem__, parts)) for parts in split]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(name: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    if name not in _ENCODERS:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _ENCODERS[name] = WordEncoder(json.load(f))
    return _ENCODERS[name]


def encode_documents(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode each whole text and decode it again.

    vocabulary: path of the tokenizer file, by default the word-level one in
    the folder TOKENIZER_DIR; Spark hands it to the executors.

    Returns id, ids (binary: little-endian unsigned 32-bit integers) and
    decoded (string), one row for each input row. NULL and empty texts have no ids.
    """
    spark = SparkSession.getActiveSession()
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for frame in batches(frames, chars=2_000_000):
            ids = encoder.encode_batch(frame["text"].tolist())
            yield pd.DataFrame({"id": frame["id"], "ids": ids, "decoded": [encoder.decode(i) for i in ids]})
        encoder.forget()  # the worker lives on and may have other work next

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Of encode_documents' rows: n_tokens, and the SHA-256 of the ids and of the decoded text."""
    return encoded.select(
        id_col,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
