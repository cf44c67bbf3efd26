"""Find credentials in texts and cut them out.

One automaton compiled from all rules passes once over the bytes and names the
lines that hold a match of any rule; exact spans are then read off these lines,
and those of private keys off the lines that follow, too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.automaton import LineScanner
from sluice.llm.words import batches

#: kind: (pattern, flags, group whose length counts, least length)
BASE_RULES = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE,
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]+", 0, 0, 24),
}
#: Formats with a fixed mark of their own, found besides the base rules.
MARKED_RULES = {
    "github": (r"gh[opsur]_[A-Za-z0-9]+", 0, 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 0, 20),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, 40),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, 0),
}
#: The line that starts or ends a private key.
_KEY_MARK = re.compile(r"-----(BEGIN|END) [A-Z ]*PRIVATE KEY-----")
#: A line break, written out or escaped as in JSON, and a line after it: base64, a header of the key, or nothing.
_KEY_LINE = re.compile(r"""[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*(?:([A-Za-z0-9+/=]+)(?=[ \t]*(?:[\r\n\\"']|\Z))|[A-Za-z-]+:[^\r\n\\]*)?""")
#: A run of base64 that no word of a sentence is as long as.
_KEY_DATA = re.compile(r"[A-Za-z0-9+/=]{16,}")
RULES = BASE_RULES | MARKED_RULES
KINDS = list(RULES)
REDACTED = "[REDACTED]"


@lru_cache(maxsize=1)
def _compiled() -> tuple[LineScanner, dict[str, re.Pattern]]:
    # Lengths are checked on the exact spans; only a bare run needs its least length here, or words would match.
    scanned = [(re.sub(r"^(\[[^]]+\])\+$", rf"\1{{{least}}}", p), flags) for p, flags, _, least in RULES.values()]
    return LineScanner(scanned), {k: re.compile(p, f | re.ASCII) for k, (p, f, _, _) in RULES.items()}


def _key_end(text: str, at: int) -> int:
    """Where a private key ends whose first line ends at the given place.

    That is behind its last line if at least half of what is in between is base64, and
    else, as where a sentence names both marks, behind the lines of base64 that follow.
    """
    mark = _KEY_MARK.search(text, at)
    if mark and mark[1] == "END":
        inside = text[at : mark.start()]
        if 2 * sum(map(len, _KEY_DATA.findall(inside))) >= len("".join(inside.split())):
            return mark.end()
    end = at
    while line := _KEY_LINE.match(text, at):
        at = line.end()
        end = at if line[1] else end
    return end


def secret_spans(texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
    """For each text, its (start, end, kind) in code points, by start and then by order of KINDS.

    Matches of one kind are the leftmost that don't overlap; those that are too
    short are dropped. A private key reaches from its first to its last line. Spans of
    different kinds may overlap. NULL has no spans.
    """
    scanner, patterns = _compiled()
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found: list[list[tuple[int, int, str]]] = [[] for _ in parts]
    raw = b"\n".join(parts)
    begin, i, before, cut = 0, 0, 0, 0  # of the text that the line is in; before: code points up to byte cut
    for start, end in scanner.matching_lines(raw):
        while start > begin + len(parts[i]):
            begin += len(parts[i]) + 1
            i, before, cut = i + 1, 0, begin
        cut = max(cut, begin)
        before += len(raw[cut:start].decode("utf-8", "surrogatepass"))
        cut = start
        line = raw[start:end].decode("utf-8", "surrogatepass")
        for kind, (_, _, group, least) in RULES.items():
            for m in patterns[kind].finditer(line):
                if m.end(group) - m.start(group) >= least:
                    end = before + m.end()
                    found[i].append((before + m.start(), _key_end(texts[i], end) if kind == "private_key" else end, kind))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with each stretch that spans cover replaced by a mark."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count and locate the secrets of each document.

    Returns id, n_assign, n_access, n_hex, base_sha256 (SHA-256 of the base
    rules' spans), spans (kind:start:end of all rules, comma-joined), one row
    for each input row. NULL and empty texts have none. Other columns are left out.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, chars=8_000_000):
            found = secret_spans(frame["text"].tolist())
            base = [[s for s in spans if s[2] in BASE_RULES] for spans in found]
            out = pd.DataFrame({"id": frame["id"]})
            for kind in BASE_RULES:
                out[f"n_{kind}"] = [sum(s[2] == kind for s in spans) for spans in base]
            out["base_sha256"] = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            out["spans"] = [_joined(spans) for spans in found]
            yield out

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id {}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return source.mapInPandas(scan, schema.format(source.schema["id"].dataType.simpleString())).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each secret in text_col replaced by a mark. NULL stays NULL."""

    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            parts = [
                pd.Series([redact(t, s) for t, s in zip(f["text"], secret_spans(f["text"].tolist()), strict=True)], dtype=object)
                for f in batches([text.to_frame("text")], chars=8_000_000)
            ]
            yield pd.concat(parts, ignore_index=True) if parts else text

    return docs.withColumn(text_col, F.pandas_udf(clean, "string")(F.col(text_col).cast("string")))
