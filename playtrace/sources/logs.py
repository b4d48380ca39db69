"""Log line sources.

A log is a folder of text files, one event per line. Lines are trimmed of
leading and trailing control characters and white space; blank lines stay (they
become rejected records downstream) and repeated lines stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_control
from ..plans.workspace import cut_lineage

#: Line counts of so many splits (of 128 MB each, by default) are sent to every task; beyond it, lines are shuffled to them.
MOST_BROADCAST_SPLITS = 5_000_000


def spread(lines: DataFrame, column: str, partitions: int | None) -> DataFrame:
    """Deal ``lines`` to ``partitions`` tasks before they are parsed; None reads them as they are stored.

    Parsing is the costly step for each line, and a log stored as a few large row
    groups is scanned by as few tasks. Spark does not move filters below a column
    that depends on the partition, so filters on parsed fields, and the parsing
    they need, stay behind the shuffle.
    """
    if partitions is None:
        return lines
    here = F.when(F.spark_partition_id() >= 0, F.col(column))
    return lines.repartition(partitions).withColumn(column, here)


def log_lines(raw: DataFrame, id_col: str = "line_id", line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim the lines of a table that already identifies each line (``line_id, line``); the columns in ``keep`` stay too."""
    return raw.select(F.col(id_col).cast("long").alias("line_id"), trim_control(F.col(line_col)).alias("line"), *keep)


def read_log_lines(spark: SparkSession, path: str, recursive: bool = True, partitions: int | None = None) -> DataFrame:
    """Scan every file under ``path`` as plain text lines.

    ``line_id`` numbers the lines by file path and by place in the file, however
    the files are split for reading: each split's lines are numbered as they are
    read, and the line counts of earlier splits are added. Only those counts, one
    for each split, are put in order together.
    """
    raw = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    splits = raw.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut_lineage(
        splits.select("file", "start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    if shifts.count() <= MOST_BROADCAST_SPLITS:
        shifts = F.broadcast(shifts)  # so that the lines stay where they are read
    numbered = raw.join(shifts, ["file", "start"]).select((F.col("at") + F.col("shift")).alias("line_id"), "value")
    return spread(numbered, "value", partitions).select("line_id", trim_control(F.col("value")).alias("line"))


def read_log_table(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a Parquet table of raw lines (``line_id, line``, more columns ignored) and trim them."""
    return log_lines(spread(spark.read.parquet(path).select("line_id", "line"), "line", partitions))
