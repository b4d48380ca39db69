"""Structured Streaming versions of the job.

Log rows (``line_id, line`` plus any other columns) arrive as files in a source
folder; the actor lookup is static. Every query keeps its progress in a
checkpoint folder, so a stopped query started again with the same folders
resumes where it stopped.

Sinks are written per micro-batch into ``batch=<id>`` folders, each published
atomically and skipped when it already exists. A batch replayed after a restart
therefore never doubles rows, and readers only ever see whole batches.
Code counts and reject counts live in Spark's state store and are emitted in
update mode; their counts only grow, so the current value of a key is the
largest one written. Instances are too many for that: each batch writes how many
entries it adds to each of its instances, and readers add these up.

Segments depend on an actor's whole history and on the team status of the
instances it visited, which late lines can change. Each batch therefore
appends its events, updates the instance entry counts, and recomputes the
segments of exactly the actors it affects: those with new events and those
who entered or left an instance whose team status changed. Readers take, per
actor, the segments of the latest batch that recomputed it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import last_field
from ..operators import reports, teams
from ..operators.sessions import PAUSE_MS, SPAN_SCHEMA, event_spans, join_spans
from ..operators.parse import EVENT_COLUMNS
from ..profile import DEFAULT, Profile
from ..plans.chain import SegmentChain
from ..sources.logs import log_lines
from ..sources.sinks import Publisher, path_exists

HOUR_MS = 60 * 60 * 1000
LOG_SCHEMA = "line_id bigint, log_file string, line string"
BATCH = "batch"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming query: its sink root and its progress checkpoint."""

    sink: str
    checkpoint: str


def log_stream(spark: SparkSession, source: str, schema: str = LOG_SCHEMA,
               max_files_per_trigger: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """A stream of trimmed ``line_id, line`` rows, with the columns in ``keep``, from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return log_lines(reader.parquet(source), keep=keep)


def _run(stream: DataFrame, paths: StreamPaths, handle: Callable[[DataFrame, int], None],
         output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", paths.checkpoint)
    writer = writer.foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_publisher(df: DataFrame, root: str) -> Publisher:
    return Publisher(df.sparkSession, root)


def _write_batch(df: DataFrame, root: str, name: str, batch_id: int, fmt: str = "parquet") -> None:
    pub = _batch_publisher(df, root)
    folder = f"{name}/{BATCH}={batch_id}"

    def write(path: str) -> None:
        if fmt == "text":
            df.write.mode("errorifexists").text(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    pub.publish(folder, write)
    pub.close()


def read_batches(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame | None:
    """All batches written to one sink folder (with their ``batch`` column), or None if none yet."""
    if not path_exists(spark, folder):
        return None
    if fmt == "text":
        return spark.read.option("basePath", folder).text(folder)
    return spark.read.option("basePath", folder).parquet(folder)


# -- stateless: events, rejects and dumps ------------------------------------------

def stream_events(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                  available_now: bool = True) -> StreamingQuery:
    """Append valid events to ``<sink>/events`` and rejected records to ``<sink>/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        chain = SegmentChain(batch, lookup, profile)
        records = chain.records.persist()
        chain = SegmentChain.from_records(records, profile)
        _write_batch(chain.events.select(*EVENT_COLUMNS), paths.sink, "events", batch_id)
        _write_batch(chain.rejects, paths.sink, "rejects", batch_id)
        records.unpersist()

    return _run(lines, paths, handle, available_now=available_now)


def stream_reject_dumps(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                        available_now: bool = True) -> StreamingQuery:
    """Append the 106 and 113 dump lines to ``role-dep`` and ``role-unexp`` text folders.

    The same lines, with their record keys, also go to the ``dump-rows`` table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        dumps = reports.reject_dump_lines(SegmentChain(batch, lookup, profile).records).persist()
        for name, dump in (("role-dep", reports.DUMP_DEPENDENT), ("role-unexp", reports.DUMP_UNEXPECTED)):
            text = dumps.filter(F.col("dump") == dump).select(F.col("text").alias("value"))
            _write_batch(text.repartition(profile.reject_dump_files), paths.sink, name, batch_id, fmt="text")
        _write_batch(dumps, paths.sink, "dump-rows", batch_id)
        dumps.unpersist()

    return _run(lines, paths, handle, available_now=available_now)


# -- stateful aggregates --------------------------------------------------------------

def _stream_updates(updates: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.sink, name, batch_id)

    return _run(updates, paths, handle, output_mode="update", available_now=available_now)


def stream_code_counts(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                       available_now: bool = True) -> StreamingQuery:
    """Running counts of valid records per code, kept in the state store."""
    events = SegmentChain(lines, lookup, profile).events
    counts = events.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return _stream_updates(counts, paths, "code-counts", available_now)


def stream_reject_summary(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                          available_now: bool = True) -> StreamingQuery:
    """Running counts of actor-attribution failures."""
    summary = reports.reject_summary(SegmentChain(lines, lookup, profile).records)
    return _stream_updates(summary, paths, "reject-summary", available_now)


def stream_instance_entries(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                            available_now: bool = True) -> StreamingQuery:
    """Enter counts per instance, added up over batches by :func:`current_team_instances`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_added_entries(SegmentChain(batch, lookup, profile).entries), paths.sink, "entry-deltas", batch_id)

    return _run(lines, paths, handle, available_now=available_now)


def _added_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("instance_id").agg(F.count(F.lit(1)).alias("added"))


def latest_counts(spark: SparkSession, sink: str, name: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Current value of a growing count table: the largest value written per key."""
    table = read_batches(spark, f"{sink}/{name}")
    if table is None:
        return None
    if not keys:
        return table.agg(*[F.max(v).alias(v) for v in values])
    return table.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])


def current_team_instances(spark: SparkSession, sink: str, profile: Profile = DEFAULT) -> DataFrame | None:
    deltas = read_batches(spark, f"{sink}/entry-deltas")
    if deltas is None:
        return None
    entries = deltas.groupBy("instance_id").agg(F.sum("added").alias("entries"))
    return entries.filter(F.col("entries").between(profile.team_min_entries, profile.team_max_entries))


# -- segments -------------------------------------------------------------------------

def stream_segments(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                    available_now: bool = True) -> StreamingQuery:
    """Keep personal and team segments up to date as lines arrive, late lines included.

    Per batch: append the batch's events, add its enter counts per instance,
    find the affected actors and recompute their segments from their whole
    history; see the module docstring.
    """
    sink = paths.sink
    # Micro-batches run without adaptive execution. Only parsing needs theirs; all that
    # follows reads written tables, so it runs as the caller's session is set.
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(SegmentChain(batch, lookup, profile).events, sink, "events", batch_id)
        stored = read_batches(spark, f"{sink}/events")
        all_events, new_events = stored.drop(BATCH), stored.filter(F.col(BATCH) == batch_id).drop(BATCH)
        _write_batch(_added_entries(teams.instance_entries(new_events, profile)), sink, "entry-deltas", batch_id)

        deltas = read_batches(spark, f"{sink}/entry-deltas")
        totals = deltas.groupBy("instance_id").agg(
            F.sum("added").alias("after"),
            F.sum(F.when(F.col(BATCH) != batch_id, F.col("added")).otherwise(F.lit(0))).alias("before"),
        )
        low, high = profile.team_min_entries, profile.team_max_entries
        flipped = totals.filter(F.col("before").between(low, high) != F.col("after").between(low, high))
        moves = all_events.filter(F.col("code").isin(profile.enter_code, profile.leave_code)).select(
            "role", last_field("payload", profile.field_separator).alias("instance_id"))
        touched = moves.join(flipped.select("instance_id"), "instance_id", "left_semi").select("role")
        _write_batch(new_events.select("role").union(touched).distinct(), sink, "affected", batch_id)
        affected = spark.read.schema("role string").parquet(f"{sink}/affected/{BATCH}={batch_id}")

        history = all_events.join(affected, "role", "left_semi")
        instances = totals.filter(F.col("after").between(low, high)).select(
            "instance_id", F.col("after").alias("entries"))
        chain = SegmentChain.from_events(history, instances, profile)
        _write_batch(chain.all_segments(), sink, "segments", batch_id)
        _write_batch(affected, sink, "recomputed", batch_id)  # last, as readers take it that the segments are complete

    return _run(lines, paths, handle, available_now=available_now)


def current_segments(spark: SparkSession, sink: str) -> DataFrame | None:
    """``stream, role, segment_no, mark, seqs``: per actor, the latest recomputed segments."""
    recomputed = read_batches(spark, f"{sink}/recomputed")
    segs = read_batches(spark, f"{sink}/segments")
    if recomputed is None or segs is None:
        return None
    latest = recomputed.groupBy("role").agg(F.max(BATCH).alias(BATCH))
    return segs.join(latest, ["role", BATCH]).select("stream", "role", "segment_no", "mark", "seqs")


# -- play sessions ----------------------------------------------------------------------

def stream_play_sessions(lines: DataFrame, lookup: DataFrame, paths: StreamPaths, profile: Profile = DEFAULT,
                         available_now: bool = True, pause_ms: int = PAUSE_MS, latest_by_ms: int = 4 * HOUR_MS) -> StreamingQuery:
    """Follow play sessions while log files arrive in the order of the hours that they name.

    ``lines`` also has each line's ``log_file``. An event is accepted if its time
    lies within its file's hour or at most ``latest_by_ms`` before it; all others
    go to ``<sink>/set-aside``. So once files of an hour arrive, no session can
    grow that ended longer before it than that and a pause. Such sessions go to
    ``<sink>/closed``. The others, a few for each active player, are written to
    ``<sink>/open`` and joined with the next batch's events.
    """
    sink = paths.sink

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Many lines share a file, so its hour is read from its name once.
        files = batch.select("log_file").distinct().select("log_file", reports.file_hour(F.col("log_file")).alias("hour_ms")).persist()
        hours = batch.select("line_id", "log_file").join(files, "log_file", "left").groupBy("line_id").agg(F.max("hour_ms").alias("hour_ms"))
        events = SegmentChain(batch, lookup, profile).events.join(hours, "line_id").persist()
        timely = F.coalesce(
            (F.col("ts_ms") >= F.col("hour_ms") - latest_by_ms) & (F.col("ts_ms") < F.col("hour_ms") + HOUR_MS), F.lit(False))
        _write_batch(events.filter(~timely).select(*EVENT_COLUMNS, "hour_ms"), sink, "set-aside", batch_id)

        spans = event_spans(events.filter(timely), pause_ms)
        hour = files.agg(F.max("hour_ms").alias("hour_ms"))
        reached = hour.first()[0]
        if batch_id:
            before = f"{sink}/open/{BATCH}={batch_id - 1}"
            spans = spans.unionByName(spark.read.schema(SPAN_SCHEMA).parquet(before))
        sessions = join_spans(spans, pause_ms).persist()
        over = F.lit(False) if reached is None else F.col("end_ms") + pause_ms < reached - latest_by_ms
        _write_batch(sessions.filter(over), sink, "closed", batch_id)
        _write_batch(sessions.filter(~over), sink, "open", batch_id)
        _write_batch(hour, sink, "reached", batch_id)  # last, as readers take it that the batch is complete
        sessions.unpersist()
        events.unpersist()
        files.unpersist()

    return _run(lines, paths, handle, available_now=available_now)


def play_sessions(spark: SparkSession, sink: str) -> DataFrame | None:
    """``role, start_ms, end_ms, events`` of all sessions so far; those still open end with their last event."""
    reached = read_batches(spark, f"{sink}/reached")
    if reached is None:
        return None
    newest = reached.agg(F.max(BATCH)).first()[0]
    closed, still_open = (read_batches(spark, f"{sink}/{name}") for name in ("closed", "open"))
    return closed.filter(F.col(BATCH) <= newest).unionByName(still_open.filter(F.col(BATCH) == newest)).select(
        "role", "start_ms", "end_ms", "events")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
