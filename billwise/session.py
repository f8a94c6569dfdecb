"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh temporary folder of its own; on a
    cluster the setting is required, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder all executors share")
        folder = tempfile.mkdtemp(prefix="billwise-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one call of a job under the shared folder, so that calls never share results."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if there is none."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(at) if system.exists(at) else None


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder for what a job keeps about ``source`` between calls, so that it can resume.

    A source that is a folder may grow.  A single file that has been replaced is another source.
    """
    status = file_status(spark, source)
    version = f"{status.getModificationTime()}-{status.getLen()}" if status and status.isFile() else ""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(f'{source} {version}'.encode()).hexdigest()[:32]}"
