"""Session settings and shared-folder helpers.

The loader never assumes a local disk: intermediate results that must
survive executor loss go to the shared folder named by
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private scratch folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library wants; the caller's own values win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# More reducers than this make shuffle bookkeeping the bottleneck; shuffled
# data is usually well below the raw input once columns are pruned.
MAX_SHUFFLE_PARTITIONS = 100_000


def sized_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Starts with enough shuffle partitions that each holds about
    ``target_partition_bytes`` of the input (so sorts and windows fit in
    executor memory and spill little), lets adaptive execution merge small
    ones, and splits files into scan tasks of the same size.  The count is
    capped at ``MAX_SHUFFLE_PARTITIONS`` (reached from about 25 TB of input).
    """
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(8, -(-int(input_bytes) // target_partition_bytes)))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "encore", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set and the session is local, a fresh private folder under the
    system temp dir is used and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="encore-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_passing: list[list[str]] = []  # scratch paths handed out in each open `passing_scratch`


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if _passing:
        _passing[-1].append(path)
    return path


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Removes, in the end, the scratch folders whose paths were made within it.

    For steps whose result no longer reads them.
    """
    _passing.append([])
    try:
        yield
    finally:
        for made in _passing.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder, and read from there.

    Compressed columns take a fraction of the space of a checkpoint.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Jobs that run Python functions there call it, so they also work when the
    package was not passed with ``--py-files`` or installed on every machine.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="encore-package-"), "encore.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(package):
            for name in files:
                if not name.endswith(".pyc"):
                    out.write(os.path.join(folder, name), os.path.relpath(os.path.join(folder, name), root))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
