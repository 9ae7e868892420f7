"""Session construction and shared-folder helpers.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  A session that has none (a
laptop or a unit test) gets a fresh folder of its own, created once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tallyho", **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC so timestamp-without-zone columns
    never shift; the web UI is off; Spark deletes a job's checkpoint files
    once nothing refers to them.  ``master`` and ``shuffle_partitions``
    are set only when given (or, for the master, when nothing else chose
    one), so under ``spark-submit`` the cluster's own settings stand.
    """
    from pyspark import SparkConf
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = _context(spark)
    if sc is not None:
        sc.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None on a Spark Connect session (which
    takes the checkpoint folder from ``spark.checkpoint.dir`` alone)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up if the session has none.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach (HDFS, S3, ...); it is read, never replaced.  Only when it is unset
    on a local master (local runs, tests) is a new local folder created and
    registered; on a cluster an unset folder is an error, since a
    machine-local folder is not reachable from the executors.
    """
    sc = _context(spark)
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current and sc is not None:
        current = sc.getCheckpointDir()
    if not current:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach "
                             "(for example on HDFS or object storage)")
        current = tempfile.mkdtemp(prefix="tallyho-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, current)
    if sc is not None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run.

    Nothing is created here; writers create it.  Each call returns a new
    path, so a run never overwrites another run's files.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage.

    Used where a job reads one intermediate several times (a crosstab cell
    table feeding margins, tests and flags; a report's filtered cohort
    feeding every section).  Without it each reuse would re-run the scans
    and shuffles behind the intermediate.  The rows go to a reliable
    checkpoint in the shared folder, so a lost executor does not send the
    job back to the source tables either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` computed once, written as Parquet to the folder that
    ``spark.checkpoint.dir`` names, and read back.

    Takes a small part of the disk that :func:`materialize` needs, whose rows
    aren't compressed.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
