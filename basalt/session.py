"""Session construction and the shared work folder.

Jobs that cut lineage (iterative fits) or keep streaming state write under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; it is read from the session and only filled in when
it is unset on a local master (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "basalt",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when set.  On a local master with nothing set,
    a fresh folder is created and recorded in the session; on a cluster an unset
    value is an error, because a machine-local folder would not survive the loss
    of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="basalt-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not sc_dir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """``df``'s rows, written to a new table under the checkpoint root and read back.

    Joined to a table, a side with a hot key can be split over several tasks;
    an aggregation directly below the join would prevent that.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint, then cache it.

    Iterative jobs run one small job per step; planning each step against a
    long lineage costs more than the step itself.  The checkpoint lives in the
    shared checkpoint folder (so a lost executor does not lose it) and the
    cache keeps steps off the disk.  Call ``unpersist()`` when done.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).persist()


class adaptive_off:
    """Context manager: disable adaptive query execution for a loop of tiny jobs.

    Re-planning after every stage pays off for large shuffles but adds a fixed
    cost to each of the hundreds of one-aggregation jobs an iterative fit runs.
    The previous setting is restored on exit.
    """

    def __init__(self, spark):
        self.spark = spark

    def __enter__(self):
        self.old = self.spark.conf.get("spark.sql.adaptive.enabled", "true")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.adaptive.enabled", self.old)
        return False


class shuffles_removed:
    """Context manager: remove each write's shuffle files as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, and a job of
    many steps needs disk for all of them at once.  The previous setting is restored on exit.
    """

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark):
        self.spark = spark

    def __enter__(self):
        self.old = self.spark.conf.get(self.SETTING, "false")
        self.spark.conf.set(self.SETTING, "true")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(self.SETTING, self.old)
        return False


__all__ = ["build_session", "checkpoint_root", "work_folder", "stored", "materialize", "adaptive_off", "shuffles_removed"]
