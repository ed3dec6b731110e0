"""Session construction and the shared working folder.

Jobs that write results, keyed tables, checkpoints or streaming state need a
folder every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or ``spark.doseflow.workDir``); the session's value is
always preferred.  Only a local-mode session without either setting gets a
fresh private folder, which keeps tests and laptop runs self-contained.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.doseflow.workDir"


def build_session(app_name: str = "doseflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce at runtime, skewed join
    partitions split, and sort-merge joins turn into broadcast joins only when
    the measured side is small.  Scan splits and post-shuffle partitions aim at
    about 256 MB, which keeps tasks few but spill-free on large inputs; a set
    ``shuffle_partitions`` is the upper bound AQE coalesces from.  Timestamps
    are handled in UTC.  ``extra`` overrides any of these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep results, tables and state."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        root = ckpt.rstrip("/") + "/doseflow"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="doseflow-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    else:
        raise RuntimeError(
            "No shared working folder: set spark.checkpoint.dir (or spark.doseflow.workDir) "
            "to a folder on the cluster file system")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = work_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the working folder, e.g. the home of one result."""
    return "/".join([work_root(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder no earlier run has used (for one-off outputs and stream state)."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the tasks that read it follow its size, not
    the number of tasks that wrote it: worth it for tables that are read many times.
    """
    folder = fresh_dir(df.sparkSession, "stored", name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dataset_tag(data_dir: str) -> str:
    """A folder-name-safe tag of an input folder (its name plus a short hash of the path)."""
    clean = data_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    return f"{name}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:8]}"


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The home of a job's stored state for one input folder.

    Stateful outputs (merged tables, incremental loads, keyed tables) of
    different inputs must never mix, so they live under the input's tag.
    """
    return job_dir(spark, dataset_tag(data_dir), *parts)
