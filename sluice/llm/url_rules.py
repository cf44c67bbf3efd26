"""Judge urls by nested host and path rules with one sorted sweep.

A host is written backwards (org.example.www.), so that a rule's host and all
its subdomains are one interval of sorted keys. Urls and rules are cut into
ranges of keys; within a range, a sweep in key order keeps the rules of the
hosts around the current url on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Behind every key that starts with a host: "/" is the character after ".".
_PAST = "/"


def url_host(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Behind the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels backwards, each with a dot behind it."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by part and key; a rule's row, which has a verdict, comes before the urls that it may fit."""
    part, stack = None, []  # of (host key, {path: (rule, verdict)})
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            if row.part != part:
                part, stack = row.part, []
            while stack and not row.key.startswith(stack[-1][0]):
                stack.pop()
            if row.verdict is not None:
                if not stack or stack[-1][0] != row.key:
                    stack.append((row.key, {}))
                stack[-1][1][row.path] = (row.rule, row.verdict)
                continue
            best = None
            for _, rules in stack:
                for size in {len(p) for p in rules}:
                    found = rules.get(row.path[:size])
                    if found and (best is None or len(found[0]) >= len(best[0])):
                        best = found
            out.append((row.id, row.host, row.path, *(best or (None, None))))
        yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] | DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    ranges: int | None = None,
) -> DataFrame:
    """Give each url the verdict of the longest rule that fits it, or else the default.

    rules: (host, path, verdict). A rule fits its host and all subdomains if the
    url's path starts with the rule's; of equally long rules the one for the more
    specific host wins, of repeated rules any. Returns id, host, path, rule (host
    and path joined, or NULL) and verdict, one row for each input row. A url that
    is NULL or has no :// gets an empty host and path and the default.

    The keys are cut into ranges at quantiles of the urls' own keys. These go on
    with path and id, so one host may fill many ranges; a rule is sent to each range
    that its host reaches into.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    order = F.concat(host_key(F.col("host")), F.lit(" "), F.col("path"), F.lit(" "), F.xxhash64("id").cast("string"))
    urls = urls.withColumn("order", order)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The cuts need no precision: a bounded draw of keys, however many urls there are.
    drawn = urls.select(F.substring("order", 1, 200).alias("order")).orderBy(F.xxhash64("order")).limit(100 * ranges)
    keys = sorted(r[0] for r in drawn.toLocalIterator())
    cuts = F.array(*(F.lit(k) for k in sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)} if keys else ())))
    cuts = cuts.cast("array<string>")

    def before(value: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut <= value))

    key = host_key(F.col("host"))
    placed = rules.select(
        F.explode(F.sequence(before(key), before(F.concat(F.regexp_replace(key, r"\.$", ""), F.lit(_PAST))))).alias("part"),
        key.alias("key"),
        key.alias("order"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
        "host",
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    none = F.lit(None).cast("string")
    rows = urls.select(
        before(F.col("order")).alias("part"), key.alias("key"), "order", "id", "host", "path", none.alias("rule"), none.alias("verdict")
    ).unionByName(placed)
    kind = urls.schema["id"].dataType.simpleString()
    swept = (
        rows.repartition(ranges, "part")
        .sortWithinPartitions("part", "order", F.col("verdict").isNull())
        .mapInPandas(_sweep, f"id {kind}, host string, path string, rule string, verdict string")
    )
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
