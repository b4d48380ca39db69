"""Where a run keeps its intermediate tables and its outputs.

Intermediate tables go to the shared folder the cluster names in
``spark.checkpoint.dir``; a run's outputs, when no output folder is given, go to
a fresh folder beside them. The setting is read from the session. Only a local
session without it gets a folder of its own (as in tests); on a cluster a
missing setting is an error, since a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtrace-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the checkpointed copy.

    The copy keeps the partitioning of ``df``, so later operators keyed the same
    way do not shuffle again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for the outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


class Staging:
    """Parquet tables that one run writes for itself and deletes when it is done with them.

    Unlike a checkpoint, a staged table is compressed and columnar, so later
    stages read only the columns they use, and its files go as soon as the run
    says so.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_folder(spark, name)
        self.tables: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = f"{self.root}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.tables.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, last: int = 0) -> None:
        """Delete all tables staged so far but the ``last`` newest."""
        old, self.tables = self.tables[: len(self.tables) - last], self.tables[len(self.tables) - last :]
        for path in old:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
