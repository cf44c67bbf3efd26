"""Column expressions used by the feeds; all are built-in Spark functions."""

from sluice.functions.cleaning import (
    DEFAULT_ACCOUNT,
    EPOCH_DAY,
    LOOPBACK_IP,
    MISSING_NUMBER,
    blank_to_null,
    clean_null_text,
    default_blank_key,
    epoch_literal,
    fill_null,
    fill_sentinels,
    floor_timestamp,
)
from sluice.functions.dates import parse_plain_timestamp, parse_text_date
from sluice.functions.encoding import encode_properties
from sluice.functions.identity import user_key
from sluice.functions.paths import action_hierarchy, normalize_event_name
from sluice.functions.validation import (
    MAX_TEXT_LENGTH,
    RESERVED_NAMES,
    name_is_valid,
    rejection_reason,
    truncate_properties,
)

__all__ = [
    "DEFAULT_ACCOUNT",
    "EPOCH_DAY",
    "LOOPBACK_IP",
    "MAX_TEXT_LENGTH",
    "MISSING_NUMBER",
    "RESERVED_NAMES",
    "action_hierarchy",
    "blank_to_null",
    "clean_null_text",
    "default_blank_key",
    "encode_properties",
    "epoch_literal",
    "fill_null",
    "fill_sentinels",
    "floor_timestamp",
    "name_is_valid",
    "normalize_event_name",
    "parse_plain_timestamp",
    "parse_text_date",
    "rejection_reason",
    "truncate_properties",
    "user_key",
]
