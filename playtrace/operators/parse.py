"""Structure log lines, flag records and keep the valid events.

Every function is one narrow projection or filter over its input, so a log of
any size is parsed in parallel, one partition per file split, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import epoch_millis, is_calendar_time, last_field, nullif_empty, trim_control
from ..profile import DEFAULT, Profile

# Error codes of the original job, per failing field.
ERR_NO_CODE = 101
ERR_NO_TIMESTAMP = 102
ERR_NO_PAYLOAD = 104
ERR_DEPENDENT = 106
ERR_ITEM_RULE = 108
ERR_SHOP_RULE = 109
ERR_MAIL_RULE = 110
ERR_SALE_RULE = 111
ERR_TRADE_SALE_RULE = 112
ERR_UNEXPECTED = 113
ERR_FIELD_MISSING = 114
ERR_NOT_AN_ACTOR = 115

# Header of an event: "INFO|", 1-10 capitals, "|[" and a 7-digit code.
_HEADER = r"INFO\|[A-Z]{1,10}\|\[([0-9]{7})"
_HEADER_WITH_PAYLOAD = r"(?s)INFO\|[A-Z]{1,10}\|\[[0-9]{7}\].*"
_CHANNEL = r"INFO\|([A-Z]{4,6})"

PARSED_COLUMNS = ["line_id", "line", "ts_text", "code", "channel", "payload", "ts_err", "code_err", "payload_err"]
EVENT_COLUMNS = ["role", "ts_ms", "code", "payload", "line_id", "slot"]


_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def _timestamp_pattern(profile: Profile) -> str:
    year = "[0-9]{4}" if profile.year is None else f"{profile.year:04d}"
    return "^" + year + r"-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_text(line: Column, profile: Profile) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss`` of a trimmed line, or null.

    Intended semantics also require a real calendar time; literal semantics take
    any digits, as they are later read leniently.

    The pattern has a fixed width, so the text is the line's first 19 characters
    once one ``rlike`` has matched.
    Spark may copy the expression into a filter on it, so it stays small and regex-light.
    """
    head = F.substring(line, 1, _TIMESTAMP_WIDTH)
    ok = line.rlike(_timestamp_pattern(profile))
    if not profile.literal:
        ok = ok & F.coalesce(is_calendar_time(head), F.lit(False))
    return F.when(ok, head)


def parse_log(lines: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Split trimmed lines into timestamp, code, channel and payload.

    Input: ``line_id, line`` with ``line`` already trimmed (see
    :func:`playtrace.sources.logs.log_lines`). Each field fails on its own with its
    error code; no row is ever dropped.
    """
    t = F.col("line")
    header = nullif_empty(F.regexp_extract(t, _HEADER_WITH_PAYLOAD, 0))
    # Drop trailing "]", keep what follows the last remaining "]", then trim
    # (null when the line has no header).
    payload = trim_control(F.substring_index(F.rtrim(header, F.lit("]")), "]", -1))
    code = nullif_empty(F.regexp_extract(t, _HEADER, 1))
    parsed = lines.select(
        "line_id",
        "line",
        timestamp_text(t, profile).alias("ts_text"),
        # Spark moves no filter below a column that depends on the partition. Without it, filters on
        # parsed fields would parse each line once for every use of a field, several times over.
        F.when(F.spark_partition_id() >= 0, code).alias("code"),
        nullif_empty(F.regexp_extract(t, _CHANNEL, 1)).alias("channel"),
        payload.alias("payload"),
    )
    return parsed.select(
        "*",
        F.when(F.col("ts_text").isNull(), F.lit(ERR_NO_TIMESTAMP)).alias("ts_err"),
        F.when(F.col("code").isNull(), F.lit(ERR_NO_CODE)).alias("code_err"),
        F.when(F.col("payload").isNull(), F.lit(ERR_NO_PAYLOAD)).alias("payload_err"),
    )


def flag_records(records: DataFrame) -> DataFrame:
    """Add the seven record-quality flags; none is ever null."""
    bad_ts = F.col("ts_err").isNotNull()
    bad_code = F.col("code_err").isNotNull()
    bad_payload = F.col("payload_err").isNotNull()
    bad_actor = F.col("role_err").isNotNull()
    return records.select(
        "*",
        (~(bad_ts | bad_code | bad_payload | bad_actor)).alias("is_valid"),
        bad_ts.alias("bad_ts"),
        bad_code.alias("bad_code"),
        bad_payload.alias("bad_payload"),
        bad_actor.alias("bad_actor"),
        F.col("role_err").eqNullSafe(ERR_DEPENDENT).alias("actor_dependent"),
        F.col("role_err").eqNullSafe(ERR_UNEXPECTED).alias("actor_unexpected"),
    )


def is_valid_record() -> Column:
    return (
        F.col("role_err").isNull()
        & F.col("ts_err").isNull()
        & F.col("code_err").isNull()
        & F.col("payload_err").isNull()
    )


def valid_events(records: DataFrame) -> DataFrame:
    """Valid records keyed by actor, with epoch-millisecond times (UTC wall clock)."""
    return records.filter(is_valid_record()).select(
        "role",
        epoch_millis("ts_text").alias("ts_ms"),
        "code",
        "payload",
        "line_id",
        "slot",
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records with an error in actor, timestamp, code or payload; the complement of :func:`valid_events`."""
    return records.filter(~is_valid_record()).select(
        "line_id", "slot", "role_err", "ts_err", "code_err", "payload_err", "line"
    )


def events_with_code(events: DataFrame, code: str, profile: Profile = DEFAULT) -> DataFrame:
    """Events of one code with their instance id (last payload field) and first-entry flag."""
    return events.filter(F.col("code") == code).select(
        *[c for c in events.columns if c != "code"],
        last_field("payload", profile.field_separator).alias("instance_id"),
        (trim_control(F.substring_index("payload", "@", 1)) == "1").alias("is_first"),
    )
