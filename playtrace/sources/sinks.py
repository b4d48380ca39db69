"""Writers of the job's outputs, each published atomically.

Data is first written to a staging folder of the current run under the output
root and then renamed into place, which is atomic on HDFS and local file systems.
A complete output, known by its ``_SUCCESS`` file, is never touched, so a stopped
job can simply be run again: the outputs it completed are kept, the others are
written afresh. Where renaming is not atomic, a stopped run can leave part of an
output; it is set aside under ``_incomplete`` and written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING = "_staging"
INCOMPLETE = "_incomplete"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class Publisher:
    """Publishes outputs under one root, staging them in a folder of this run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self._staging = f"{self.root}/{STAGING}/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether output ``name`` is there and complete."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def publish(self, name: str, write: Callable[[str], None]) -> bool:
        """Write output ``name`` with ``write(folder)`` unless it already exists.

        Returns True when this call wrote it, False when an earlier complete
        output was kept unchanged.
        """
        if self.exists(name):
            return False
        staged = f"{self._staging}/{name}"
        write(staged)
        fs, final = _fs(self.spark, self.path(name))
        _, src = _fs(self.spark, staged)
        fs.mkdirs(final.getParent())
        if fs.exists(final):
            _, aside = _fs(self.spark, f"{self.root}/{INCOMPLETE}/{self.run_id}/{name}")
            fs.mkdirs(aside.getParent())
            fs.rename(final, aside)
        if not fs.rename(src, final):
            raise IOError(f"could not publish {staged} as {self.path(name)}")
        return True

    def close(self) -> None:
        """Remove this run's (now empty) staging folder."""
        fs, p = _fs(self.spark, self._staging)
        if fs.exists(p):
            fs.delete(p, True)


def write_segments(segments: DataFrame, folder: str) -> None:
    """JSON lines ``{"role", "mark", "seqs"}``, one per segment, in any file split."""
    segments.select("role", "mark", "seqs").write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)


def write_segment_history(segments: DataFrame, folder: str) -> None:
    """Segment JSON lines in one folder per ``stream``."""
    segments.select("stream", "role", "mark", "seqs").write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).partitionBy("stream").json(folder)


def write_code_counts(counts: DataFrame, folder: str) -> None:
    """One text file of ``(code,count)`` lines, most frequent first.

    There is one line per event code, so one task sorts and writes them.
    """
    ordered = counts.repartition(1).sortWithinPartitions(F.desc("n"), "code")
    ordered.select(F.format_string("(%s,%d)", "code", "n").alias("value")).write.mode("errorifexists").text(folder)


def write_dump(dump_lines: DataFrame, folder: str, files: int) -> None:
    """A reject dump as text lines, in at most ``files`` files.

    A round-robin repartition keeps the upstream work fully parallel and only
    moves the dump lines themselves.
    """
    dump_lines.select(F.col("text").alias("value")).repartition(files).write.mode("errorifexists").text(folder)


def write_table(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(folder)


def write_report(rows: DataFrame, folder: str) -> None:
    """A few report rows as one file of JSON lines."""
    rows.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
