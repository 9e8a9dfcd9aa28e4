"""Small storage helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import tabforge


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a schema, a manifest), replacing it."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small text file written by :func:`write_text` (any name, hidden ones included)."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the package source when first asked: outputs written by other code are never reused."""
    root = os.path.dirname(tabforge.__file__)
    h = hashlib.sha1()
    for dirpath, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:10]


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of all files under ``paths`` (name, size, time of change): a build is reused only for the same input.

    Spark lists the files in parallel and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files")).first()
    return hashlib.sha1(f"{row['n']} {row['files']}".encode()).hexdigest()[:10]


POINTER = "published.txt"


def published(spark: SparkSession, base: str) -> str | None:
    """The folder last published under ``base`` (see :func:`publish`), or None."""
    pointer = base.rstrip("/") + "/" + POINTER
    if not path_exists(spark, pointer):
        return None
    name = read_text(spark, pointer).strip()
    return base.rstrip("/") + "/" + name if name else None


def new_attempt(base: str) -> str:
    """A fresh folder under ``base`` for one build; concurrent builds never share one."""
    return base.rstrip("/") + "/attempt-" + uuid.uuid4().hex[:12]


def publish(spark: SparkSession, base: str, attempt: str) -> None:
    """Make a finished build the current one: readers follow the pointer, so a build in
    progress or an older one still being read is never overwritten or deleted."""
    replace_text(spark, base.rstrip("/") + "/" + POINTER, attempt.rstrip("/").rsplit("/", 1)[1])


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file beside the old one, then put it in its place in one step: readers see either."""
    jvm, fresh = spark.sparkContext._jvm, f"{path}.{uuid.uuid4().hex[:12]}"
    write_text(spark, fresh, text)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (fresh, path))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(source), fs.makeQualified(target), overwrite)
