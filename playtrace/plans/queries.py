"""Named queries over a folder of tables.

Each function takes a session and a folder holding ``game_log.parquet`` (raw
lines: ``line_id, log_file, line``), ``motion_lookup.parquet`` (``code,
field_index``) and ``segment_store.parquet`` (``store_file, json``), and returns
one DataFrame with a fixed set of columns. Functions ending in ``_literal`` use
the original job's literal semantics (see :class:`playtrace.profile.Profile`).
Queries that write outputs put them in a fresh run folder under the session's
checkpoint directory (see :mod:`playtrace.plans.workspace`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_control
from ..operators import actors, graph, history, parse, patterns, reports, segments, teams, trade
from ..operators.parse import EVENT_COLUMNS, PARSED_COLUMNS
from ..profile import DEFAULT, LITERAL_PROFILE, Profile
from ..sources.logs import read_log_table
from ..sources.lookup import read_lookup_table
from ..sources.sinks import Publisher, write_code_counts, write_segments, write_table
from ..sources.store import read_segments as read_segment_store
from ..sources.store import whole_segments
from . import pipeline
from .chain import SegmentChain
from .workspace import cut_lineage, new_run_folder

SEGMENT_COLUMNS = ["role", "segment_no", "mark", "seqs"]
RECORD_COLUMNS = actors.RECORD_COLUMNS
#: Set this where the log is stored in fewer row groups than the cluster has cores.
LOG_PARTITIONS = "spark.playtrace.logPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def log_table(spark: SparkSession, tables_dir: str, name: str = "game_log") -> DataFrame:
    """The trimmed lines of a log table, dealt to as many tasks as the session setting ``LOG_PARTITIONS`` says, if any."""
    partitions = spark.conf.get(LOG_PARTITIONS, None)
    return read_log_table(spark, table_path(tables_dir, name), int(partitions) if partitions else None)


def load_chain(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT, log: str = "game_log") -> SegmentChain:
    """The job's stage chain over a log table and the ``motion_lookup`` table of a folder."""
    lines = log_table(spark, tables_dir, log)
    lookup = read_lookup_table(spark, table_path(tables_dir, "motion_lookup"), profile)
    return SegmentChain(lines, lookup, profile)


def _write(spark: SparkSession, run: str, output: str, write) -> None:
    """Publish one output in a fresh run folder."""
    publisher = Publisher(spark, new_run_folder(spark, run))
    publisher.publish(output, write)
    publisher.close()


def _write_segments(segs: DataFrame, output: str) -> DataFrame:
    """Write packed segments as JSON lines and return them."""
    segs = cut_lineage(segs.select(*SEGMENT_COLUMNS))
    _write(segs.sparkSession, "segments", output, lambda folder: write_segments(segs, folder))
    return segs


# -- sources -----------------------------------------------------------------------

def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_table(spark, tables_dir)


def read_actor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup_table(spark, table_path(tables_dir, "motion_lookup"))


def read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events; unusable JSON lines are written to ``quarantine/`` in the run's folder."""
    stored = read_segment_store(spark.read.parquet(table_path(tables_dir, "segment_store")))
    _write(spark, "read-segments", "quarantine", lambda folder: write_table(stored.quarantine, folder))
    return stored.rows


# -- parsing and attribution -------------------------------------------------------

def parse_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).parsed.select(*PARSED_COLUMNS)


def attribute_by_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return actors.attribute_by_lookup(c.parsed, c.lookup, c.profile)


def attribute_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return actors.attribute_by_rules(c.parsed, c.lookup, c.profile)


def attribute_by_rules_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir, LITERAL_PROFILE)
    return actors.attribute_by_rules(c.parsed, c.lookup, c.profile)


def validate_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).records.select(*RECORD_COLUMNS)


def validate_actors_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir, LITERAL_PROFILE).records.select(*RECORD_COLUMNS)


def flag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).flagged.select(
        "line_id", "slot", "is_valid", "bad_ts", "bad_code", "bad_payload", "bad_actor",
        "actor_dependent", "actor_unexpected",
    )


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).events.select(*EVENT_COLUMNS)


def valid_events_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir, LITERAL_PROFILE).events.select(*EVENT_COLUMNS)


def events_with_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return parse.events_with_code(c.events, c.profile.enter_code, c.profile).select(
        "role", "ts_ms", "payload", "line_id", "slot", "instance_id", "is_first"
    )


def actor_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    # The running count reads its input twice (rows and per-slice totals): parse once.
    events = c.pin("events")
    return segments.actor_timelines(events, c.profile).select(*EVENT_COLUMNS, "position")


# -- teams ------------------------------------------------------------------------

def team_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).team_instances.select("instance_id", "entries")


def team_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).transitions


def team_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).intervals


def team_intervals_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir, LITERAL_PROFILE).intervals


def tag_team_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).tagged.select(*EVENT_COLUMNS, "is_team")


def personal_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).personal.select(*EVENT_COLUMNS)


def team_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).team.select(*EVENT_COLUMNS)


# -- segments ---------------------------------------------------------------------

def grade_segment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).grade_events.select(*EVENT_COLUMNS, "segment_no", "mark")


def team_segment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).team_events.select(*EVENT_COLUMNS, "segment_no", "mark")


def grade_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_segments(load_chain(spark, tables_dir).grade_segments, pipeline.PERSONAL)


def grade_segments_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_segments(load_chain(spark, tables_dir, LITERAL_PROFILE).grade_segments, pipeline.PERSONAL)


def team_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_segments(load_chain(spark, tables_dir).team_segments, pipeline.TEAM)


def team_segments_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_segments(load_chain(spark, tables_dir, LITERAL_PROFILE).team_segments, pipeline.TEAM)


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).segment_sizes()


# -- reports ----------------------------------------------------------------------

def code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event codes by frequency, also written as a text file to the run's folder."""
    counts = cut_lineage(load_chain(spark, tables_dir).code_counts())
    _write(spark, "code-counts", pipeline.CODE_COUNTS, lambda folder: write_code_counts(counts, folder))
    return counts


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).reject_summary()


def reject_counts_by_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_counts_by_error(load_chain(spark, tables_dir).records)


def unexpected_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unexpected_code_counts(load_chain(spark, tables_dir).records)


def sample_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return reports.sample_rejects(c.records, c.profile)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir).stage_counts()


def stage_counts_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_chain(spark, tables_dir, LITERAL_PROFILE).stage_counts()


def actor_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.actor_event_counts(load_chain(spark, tables_dir).tagged)


def instance_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return reports.instance_entry_counts(c.entries, c.profile)


def team_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return reports.team_rosters(c.entries, c.team_instances)


def grade_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grade_code_mix(load_chain(spark, tables_dir).grade_events)


def team_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_interval_counts(load_chain(spark, tables_dir).intervals)


def busiest_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_actors(load_chain(spark, tables_dir).events)


def approx_actor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_actor_count(load_chain(spark, tables_dir).events)


def approx_actors_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_actors_per_code(load_chain(spark, tables_dir).events)


def approx_segment_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_size_quantiles(load_chain(spark, tables_dir).segment_sizes())


def newcomer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return reports.newcomer_retention(c.pin("events"), c.profile)


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "game_log"))
    return reports.late_line_report(raw.select("log_file", trim_control(F.col("line")).alias("line")))


def instance_team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    arrivals = spark.read.parquet(table_path(tables_dir, "game_log")).select("line_id", "log_file")
    c = load_chain(spark, tables_dir)
    return reports.instance_team_history(c.entries, arrivals, c.profile)


def grade_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long players stay at each grade."""
    c = load_chain(spark, tables_dir)
    return reports.grade_pacing(reports.grade_stays(c.personal, c.profile), c.profile)


def frequent_segment_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of event codes that at least a tenth of all grade segments share."""
    return patterns.frequent_patterns(patterns.segment_codes(load_chain(spark, tables_dir).grade_events))


def time_played_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which players were in team instances at the same time, and for how long."""
    return teams.time_played_together(cut_lineage(teams.instance_stays(load_chain(spark, tables_dir).transitions)))


def team_companion_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_chain(spark, tables_dir)
    return graph.companion_components(c.transitions)


def trade_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose sales lead in a circle back to them, a trace of laundered goods and money."""
    return trade.trade_rings(trade.trade_sales(load_chain(spark, tables_dir).events))


# -- the segment store --------------------------------------------------------------

def segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored segments and those of the log, each once; written as a new store."""
    store = spark.read.parquet(table_path(tables_dir, "segment_store"))
    new = load_chain(spark, tables_dir).all_segments()
    return pipeline.update_history(store, new, new_run_folder(spark, "segment-history"))


def segment_store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored segments against those computed again from the log of their week, ``earlier_log``."""
    store = spark.read.parquet(table_path(tables_dir, "segment_store"))
    fresh = load_chain(spark, tables_dir, log="earlier_log").all_segments()
    return pipeline.reconcile_store(store, fresh, new_run_folder(spark, "reconciliation"))


# -- whole-job runs ---------------------------------------------------------------

def _segment_log(spark: SparkSession, tables_dir: str, profile: Profile) -> DataFrame:
    lines = log_table(spark, tables_dir)
    lookup = read_lookup_table(spark, table_path(tables_dir, "motion_lookup"), profile)
    out = new_run_folder(spark, "segment-log")
    return pipeline.segment_log(lines, lookup, out, profile).segments


def segment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_log(spark, tables_dir, DEFAULT)


def segment_log_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_log(spark, tables_dir, LITERAL_PROFILE)


def log_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = log_table(spark, tables_dir)
    lookup = read_lookup_table(spark, table_path(tables_dir, "motion_lookup"))
    return pipeline.log_to_events(lines, lookup, new_run_folder(spark, "log-to-events"))


def reject_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = log_table(spark, tables_dir)
    lookup = read_lookup_table(spark, table_path(tables_dir, "motion_lookup"))
    dumps, _ = pipeline.reject_audit(lines, lookup, new_run_folder(spark, "reject-audit"))
    return dumps
