"""Replay of dead letters: records that an earlier run could not deliver.

Letters hold their properties as JSON text of unknown shape, so they are checked
without a schema, by the collector's rules. Outcomes of every replay are stored; a
letter that was accepted is never sent again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import parse_plain_timestamp
from sluice.functions.validation import NAME_PATTERN, RESERVED_NAMES, event_name_is_valid
from sluice.operators.delivery import DEFAULT_BATCH_SIZE, cap_writers, send_checked
from sluice.operators.transport import FileTransport
from sluice.plans.common import table
from sluice.session import run_dir
from sluice.sources.tables import normalize_date, path_kind

LETTER_OUT = ("letter_id", "job", "dt", "project", "type", "distinct_id", "event", "ok", "reason")
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
#: Follows the text in an object of two members, so that text after a complete object is an error.
_END = "end of the letter's properties"


def json_object(text: Column) -> Column:
    """The members of the one JSON object that ``text`` holds, as a map of variants; NULL for any other text."""
    both = F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit(f', "{_END}": 0}}')))
    members = F.try_variant_get(both, "$", "map<string, variant>")
    # Only an object can be taken for a map.
    return F.when((F.size(members) == 2) & members[_END].isNotNull(), F.try_variant_get(members["p"], "$", "map<string, variant>"))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_bad(value: Column) -> Column:
    """A list that has anything but texts; all other JSON values can be taken."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(F.exists(items, lambda x: F.coalesce(_kind(x) != "STRING", F.lit(True))), F.lit(False))


def letter_reason(record_type: Column, event: Column, members: Column, reserved=RESERVED_NAMES) -> Column:
    """The first rule that a letter breaks, else NULL; ``members`` come from :func:`json_object`."""
    present = F.map_filter(members, lambda name, value: ~F.is_variant_null(value))
    low = [r.lower() for r in reserved]
    bad_name = F.exists(F.map_keys(present), lambda n: ~n.rlike(rf"\A{NAME_PATTERN}\z") | F.lower(n).isin(low))
    time = present["$time"]
    text = F.when(_kind(time) == "STRING", F.try_variant_get(time, "$", "string"))
    real = text.rlike(_TIME) & parse_plain_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSS").isNotNull()
    return (
        F.when(members.isNull(), F.lit("bad_record"))
        .when((record_type == "track") & ~event_name_is_valid(event, reserved), F.lit("bad_event_name"))
        .when(bad_name, F.lit("bad_property_name"))
        .when(F.exists(F.map_values(present), _is_bad), F.lit("bad_value"))
        .when(time.isNotNull() & ~F.coalesce(real, F.lit(False)), F.lit("bad_time"))
    )


def replay_dead_letters(letters: DataFrame, transport, state_dir: str, job: str | None = None, run_date: str | None = None,
                        writers: int | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Send letters (of one job or day, if given) to their own projects; returns this replay's outcomes.

    Copies of a letter are sent once. ``state_dir`` keeps the outcomes of all replays:
    letters that one of them delivered are left out. The letters' table isn't
    changed; :func:`remaining_letters` tells which are still undelivered.
    """
    chosen = letters
    if job is not None:
        chosen = chosen.where(F.col("job") == job)
    if run_date is not None:
        chosen = chosen.where(F.col("dt") == normalize_date(run_date))
    chosen = remaining_letters(chosen, state_dir).dropDuplicates(["letter_id"])
    parsed = chosen.withColumn("_members", json_object(F.col("properties")))
    checked = parsed.withColumn("reason", letter_reason(F.col("type"), F.col("event"), F.col("_members")))
    checked = checked.select("letter_id", "job", "dt", "project", "type", "distinct_id", "event", "properties", "reason")
    return send_checked(cap_writers(checked, writers), transport, f"{state_dir}/replays/{uuid.uuid4().hex}", batch_size,
                        keep="letter_id long")


def remaining_letters(letters: DataFrame, state_dir: str) -> DataFrame:
    """The letters that no replay below ``state_dir`` has delivered yet."""
    if path_kind(letters.sparkSession, f"{state_dir}/replays") is None:
        return letters
    replayed = letters.sparkSession.read.option("recursiveFileLookup", "true").schema("letter_id long, ok boolean").parquet(
        f"{state_dir}/replays")
    return letters.join(replayed.where("ok").select("letter_id"), "letter_id", "left_anti")


def dead_letter_replay(spark: SparkSession, root: str | None, job: str | None = None, run_date: str | None = None) -> DataFrame:
    """Replay the stored dead letters (default: all) and return the outcome of each letter."""
    folder = run_dir(spark, "dead_letter_replay")
    letters = table(spark, root, "dead_letters")
    return replay_dead_letters(letters, FileTransport(f"{folder}/sent"), folder, job, run_date).select(*LETTER_OUT)
