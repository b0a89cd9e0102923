"""Spark session settings and shared-storage helpers.

Jobs that cut lineage or keep state (training saves, staged topics, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which
on a cluster is shared storage visible to every executor.  The helpers here
read that setting from the session; only a ``local[...]`` session without
the setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def build_session(app_name: str = "clickguard", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect.

    Adaptive query execution stays on so that shuffle partition counts and
    skewed partitions are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster a missing setting is an error: state must live on storage
    every executor sees, so there is no machine-local default there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is visible to every task it runs.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickguard-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running jobs "
            "that keep state")
    return root.rstrip("/")


def reusable(df):
    """Checkpoint rows that several passes will read, cutting their lineage.

    Derived rows (parsed vectors, scores, per-line reasons) are small next
    to the work that produced them, so saving them once under
    ``spark.checkpoint.dir`` beats recomputing them for every pass.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/clickguard-{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible storage."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a note) in one call."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename within one file system; used to publish a finished save."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; false if it exists already, also when several callers try at the same time."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system checks and creates in two steps; the operating system does it in one.
        try:
            with open(jpath.toUri().getPath(), "x", encoding="utf-8") as out:
                out.write(text)
            return True
        except FileExistsError:
            return False
    try:
        out = fs.create(jpath, False)
    except Py4JJavaError:
        if fs.exists(jpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def finish_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill ``folder``, unless an earlier call finished that.

    It writes below a hidden name of its own, which then becomes ``folder``:
    what a stopped call left behind is ignored and never taken for a result.
    """
    if not path_exists(spark, folder):
        parent, name = folder.rsplit("/", 1)
        attempt = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
        make_dirs(spark, parent)
        write(attempt)
        if not rename_path(spark, attempt, folder):
            raise RuntimeError(f"could not move {attempt} to {folder}")
    return folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Jobs that run Python on executors (Arrow-batched scoring, training,
    the SQL scorer) pickle references to this package's functions; the
    package is zipped and added with ``addPyFile`` so executors on any
    cluster can import it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="clickguard-pkg-"), "clickguard.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
