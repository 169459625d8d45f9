"""Where jobs write: a folder under the cluster's shared checkpoint directory.

A cluster names its shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Jobs write their tables and streaming checkpoints below it so that lost
executors never take job output with them.  Only when the setting is absent
(a local session, as in tests) a scratch folder is created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(f"{_CONF_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lakepipe-")
        spark.conf.set(_CONF_KEY, root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/lakepipe/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with a file at any depth, hidden ones aside."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getLength()


def materialize(spark: SparkSession, df, name: str = "stage", compression: str = "snappy"):
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but through the columnar writer,
    and survives lost executors because the files live in shared storage.
    """
    path = job_dir(spark, name)
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_copy(spark: SparkSession, df, name: str = "stage"):
    """Like ``materialize``, for results that are not read after the ``with`` block: the copy then goes."""
    path = job_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, hpath = _file_system(spark, path)
        fs.delete(hpath, True)


def ship_package(spark: SparkSession) -> None:
    """Make ``lakepipe`` importable in the executors' Python workers.

    Python code that runs in tasks (``mapInPandas``) imports the package by
    name.  Where it is not installed on the executors, a zip of it is added
    with ``addPyFile``, once per session.
    """
    import shutil

    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    holder = sc if sc is not None else spark
    if getattr(holder, "_lakepipe_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = local_path(shared_root(spark))
    if shared is not None:
        staging = f"{shared}/lakepipe/code-{uuid.uuid4().hex[:12]}"
        os.makedirs(staging, exist_ok=True)
    else:
        # addPyFile needs a local archive; Spark copies it to every executor.
        staging = tempfile.mkdtemp(prefix="lakepipe-code-")
    archive = shutil.make_archive(f"{staging}/lakepipe", "zip", os.path.dirname(package_dir), "lakepipe")
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    holder._lakepipe_shipped = True
