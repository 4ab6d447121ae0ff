"""Where the library keeps the tables it writes.

Persistent outputs (cleaned tables, merge targets, stream checkpoints,
quarantines) live under the shared folder the cluster names in
``spark.checkpoint.dir``. In local mode without that setting a fresh
private folder is created and registered, so tests and notebooks work
out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Version of the layout of persistent tables and their progress. A change of
# format takes a new one, so state in an older format is never read.
LAYOUT = "layout-3"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured shared checkpoint folder, creating a private one in local mode.

    The configured folder is the same for every session that names it, unlike
    ``getCheckpointDir()``, which Spark ends in a new random folder for each
    application. Tables and progress therefore outlive the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="ridelens-")
    sc.setCheckpointDir(root)
    spark.conf.set(_CONF_KEY, root)
    return root


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable folder for table ``name`` written from input ``source``.

    The same input always maps to the same folder, so re-running a merge or
    restarting a stream finds its earlier progress.
    """
    root = checkpoint_root(spark)
    base = os.path.join(root, "ridelens", LAYOUT, name)
    if source is None:
        return base
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return os.path.join(base, digest)


def local_folder(path: str) -> str:
    """Path without a ``file:`` scheme, for driver-side bookkeeping files."""
    return _local_path(path)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one written copy of table ``name``."""
    import uuid

    return os.path.join(checkpoint_root(spark), "ridelens", name, uuid.uuid4().hex)


def write_table(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet into a fresh folder and return the table read back.

    Reading the written table back cuts the lineage, so later steps start
    from stored files instead of recomputing the plan, and a lost executor
    only costs the tasks of the current step.
    """
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; False when it does not exist."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
