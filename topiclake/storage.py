"""Where jobs keep their outputs, and small file-system operations.

All job outputs (the lake copy, staged tables, models, reports, stream
checkpoints) live below one shared folder that every executor can reach. That
folder is the session's ``spark.checkpoint.dir``: on a cluster it names shared
storage (HDFS, object storage), so outputs and checkpoints survive the loss of
any executor. Only when the setting is absent *and* Spark runs in local mode do
we create a folder of our own and make it the context's checkpoint directory,
so that tests and laptop runs work; on a cluster an unset folder is an error.

File operations go through Hadoop's ``FileSystem`` API on the JVM, so they work
for every scheme Spark can write to, not only the local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for outputs and checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application subfolder; use its parent.
            root = root.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage that all executors can reach"
            )
        # The setting is fixed once the session runs; record the folder as the
        # context's checkpoint directory instead (read back above next time).
        root = tempfile.mkdtemp(prefix="topiclake-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(source: str) -> str:
    """A short stable name for an input location, to keep outputs apart."""
    if source.startswith("file:"):
        source = "/" + source.removeprefix("file:").lstrip("/")
    location = source.rstrip("/") if "://" in source else os.path.abspath(source)
    return hashlib.sha1(location.encode()).hexdigest()[:12]


def work_path(spark: SparkSession, source: str, *parts: str) -> str:
    """``<shared root>/topiclake/<key of source>/<parts...>``."""
    return "/".join([shared_root(spark), "topiclake", dataset_key(source), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; readers see the earlier content or the new one, never a part."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _rename_over(spark, fs, fresh, p)


def _rename_over(spark: SparkSession, fs, source, target) -> None:
    """Put one file in the place of another in a single step."""
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(source, target, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        str(s.getPath().toString())
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Put a copy of one file in the place of ``target``; readers see the earlier file or the new one."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sfs, sp = _fs(spark, source)
    tp = jvm.org.apache.hadoop.fs.Path(target)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex[:12]}.tmp")
    # A private (uncached) instance, so that switching off the checksum side
    # file of checksummed local file systems affects this copy only.
    tfs = jvm.org.apache.hadoop.fs.FileSystem.newInstance(tp.toUri(), conf)
    try:
        tfs.setWriteChecksum(False)
        jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, sp, tfs, fresh, False, True, conf)
        _rename_over(spark, tfs, fresh, tp)
    finally:
        tfs.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (scratch output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_run_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """A fresh, unique folder name below ``parent`` for one run's scratch output."""
    return f"{parent.rstrip('/')}/_{prefix}-{uuid.uuid4().hex[:12]}"
