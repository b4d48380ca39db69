"""The whole job and its two partial runs.

:func:`segment_log` takes raw lines and the actor lookup and writes, under one
output root:

- ``personal/`` and ``team/``: segment JSON lines ``{role, mark, seqs}``;
- ``code-counter/``: one text file of ``(code,count)`` lines, most frequent first;
- ``invalid/role-dep/`` and ``invalid/role-unexp/``: the reject dumps;
- ``report/``: the reject counts, a reject sample and the stage counts, as JSON lines.

The report is returned as well. Every
output is published atomically and an existing one is kept, so running the job
again after a stop completes exactly the missing outputs.

:func:`log_to_events` writes the event table and the quarantined rejects;
:func:`reject_audit` writes the dumps and reports on attribution failures.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.history import first_event_ms, merge_segments, reconcile_segments
from ..operators.parse import EVENT_COLUMNS
from ..profile import DEFAULT, Profile
from ..sources.sinks import (
    Publisher, write_code_counts, write_dump, write_report, write_segment_history, write_segments, write_table,
)
from ..sources.store import parse_segment_json, whole_segments
from .chain import STREAM_PERSONAL, STREAM_TEAM, SegmentChain
from .workspace import cut_lineage

log = logging.getLogger("playtrace")

PERSONAL = "personal"
TEAM = "team"
CODE_COUNTS = "code-counter"
ROLE_DEP = "invalid/role-dep"
ROLE_UNEXP = "invalid/role-unexp"
ALL_OUTPUTS = (PERSONAL, TEAM, CODE_COUNTS, ROLE_DEP, ROLE_UNEXP)
REPORT_REJECTS, REPORT_SAMPLE, REPORT_STAGES = "report/reject-counts", "report/reject-sample", "report/stage-counts"
EVENTS = "events"
REJECTS = "rejects"
HISTORY = "segments"
QUARANTINE = "quarantine"


@dataclass
class RunReport:
    """What a run wrote and what it measured."""

    root: str
    written: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    reject_summary: Row | None = None
    reject_sample: list[Row] = field(default_factory=list)
    stage_counts: dict[str, int] = field(default_factory=dict)


@dataclass
class SegmentLogResult:
    segments: DataFrame
    report: RunReport


def _publish(pub: Publisher, report: RunReport, name: str, write) -> None:
    (report.written if pub.publish(name, write) else report.kept).append(name)


def _audit(chain: SegmentChain, pub: Publisher, report: RunReport, profile: Profile) -> None:
    """Reject counts, the reject sample and the two dumps."""
    report.reject_summary = chain.reject_summary().first()
    sample = reports.sample_rejects(chain.records, profile)
    report.reject_sample = sample.collect()
    spark = pub.spark
    pub.publish(REPORT_REJECTS, lambda folder: write_report(spark.createDataFrame([report.reject_summary]), folder))
    pub.publish(REPORT_SAMPLE, lambda folder: write_report(spark.createDataFrame(report.reject_sample, sample.schema), folder))
    log.info("reject counts: %s", report.reject_summary)
    dumps = reports.reject_dump_lines(chain.records)
    for name, dump in ((ROLE_DEP, reports.DUMP_DEPENDENT), (ROLE_UNEXP, reports.DUMP_UNEXPECTED)):
        _publish(pub, report, name, lambda folder, d=dump: write_dump(
            dumps.filter(F.col("dump") == d), folder, profile.reject_dump_files))


def segment_log(
    lines: DataFrame,
    lookup: DataFrame,
    out_root: str,
    profile: Profile = DEFAULT,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
) -> SegmentLogResult:
    """Run the whole job; see the module docstring for the outputs.

    ``lookup`` must be validated (see :mod:`playtrace.sources.lookup`), which
    fails the run on unusable rows before anything is written. ``outputs``
    limits which outputs are written; reports are always produced.
    """
    spark = lines.sparkSession
    chain = SegmentChain(lines, lookup, profile).materialize()
    pub = Publisher(spark, out_root)
    report = RunReport(root=out_root)

    segments = chain.checkpoint(chain.all_segments())
    if PERSONAL in outputs:
        _publish(pub, report, PERSONAL,
                 lambda folder: write_segments(segments.filter(F.col("stream") == STREAM_PERSONAL), folder))
    if TEAM in outputs:
        _publish(pub, report, TEAM,
                 lambda folder: write_segments(segments.filter(F.col("stream") == STREAM_TEAM), folder))
    if CODE_COUNTS in outputs:
        _publish(pub, report, CODE_COUNTS, lambda folder: write_code_counts(chain.code_counts(), folder))
    if ROLE_DEP in outputs or ROLE_UNEXP in outputs:
        _audit(chain, pub, report, profile)
    report.stage_counts = {r["stage"]: r["n"] for r in chain.stage_counts().collect()}
    log.info("stage counts: %s", report.stage_counts)
    stages = spark.createDataFrame(list(report.stage_counts.items()), "stage string, n long")
    pub.publish(REPORT_STAGES, lambda folder: write_report(stages, folder))
    pub.close()
    return SegmentLogResult(segments.select("stream", "role", "segment_no", "mark", "seqs"), report)


def log_to_events(lines: DataFrame, lookup: DataFrame, out_root: str, profile: Profile = DEFAULT) -> DataFrame:
    """Write the event table to ``events/`` and the rejected records to ``rejects/``.

    Every record lands in exactly one of the two; their counts go to ``report/``. Returns the event table as
    written; nothing is deduplicated.
    """
    spark = lines.sparkSession
    chain = SegmentChain(lines, lookup, profile)
    chain.pin("records")
    pub = Publisher(spark, out_root)
    pub.publish(EVENTS, lambda folder: write_table(chain.events.select(*EVENT_COLUMNS), folder))
    pub.publish(REJECTS, lambda folder: write_table(chain.rejects, folder))
    pub.publish(REPORT_REJECTS, lambda folder: write_report(chain.reject_summary(), folder))
    pub.close()
    return spark.read.parquet(pub.path(EVENTS))


def reject_audit(lines: DataFrame, lookup: DataFrame, out_root: str, profile: Profile = DEFAULT) -> tuple[DataFrame, RunReport]:
    """Write the reject dumps and report counts and a sample; returns the dump lines."""
    spark = lines.sparkSession
    chain = SegmentChain(lines, lookup, profile)
    chain.pin("records")
    pub = Publisher(spark, out_root)
    report = RunReport(root=out_root)
    _audit(chain, pub, report, profile)
    pub.close()
    return reports.reject_dump_lines(chain.records), report


def update_history(store: DataFrame, new: DataFrame, out_root: str) -> DataFrame:
    """Merge a run's segments with those of an earlier store into a new one under ``out_root``.

    ``store`` has ``store_file, json``; it is only read. ``new`` has ``stream, role,
    mark, seqs``. Writes ``segments/``, JSON lines in one folder per stream, and
    ``quarantine/``, the stored lines that could not be read. Returns the merged
    segments with their ``source``.
    """
    stored = whole_segments(store)
    merged = cut_lineage(merge_segments(stored.rows, new))
    pub = Publisher(store.sparkSession, out_root)
    pub.publish(HISTORY, lambda folder: write_segment_history(merged, folder))
    pub.publish(QUARANTINE, lambda folder: write_table(stored.quarantine, folder))
    pub.close()
    return merged


def reconcile_store(store: DataFrame, fresh: DataFrame, out_root: str) -> DataFrame:
    """Compare stored segments (``store_file, json``) with ``fresh`` ones.

    Stored lines that cannot be read, or whose first event has no time, are
    written to ``quarantine/`` under ``out_root``.
    """
    parsed = parse_segment_json(store)
    usable = F.col("ok") & first_event_ms(F.col("seqs")).isNotNull()
    pub = Publisher(store.sparkSession, out_root)
    pub.publish(QUARANTINE, lambda folder: write_table(parsed.filter(~usable).select(*store.columns), folder))
    pub.close()
    return reconcile_segments(whole_segments(store).rows, fresh)
