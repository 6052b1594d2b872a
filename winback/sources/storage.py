"""Where stored tables live, and reuse of a stored table until a refresh.

Stored tables go under one root folder.  Unless a caller passes a root, it
is the folder that ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
names, which on a cluster is shared storage that every executor can reach.
It stays the same in later sessions, so they find the tables again.

A stored table records its schema, a fingerprint of the inputs it was built
from, the settings of the build and ``TABLE_VERSION``; it is reused while all
of them match and rebuilt when one changes or a refresh is requested.  File checks go through Hadoop's FileSystem, so
paths may be on any store Spark can write to.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: to be raised when stored tables of an earlier release must be built anew
TABLE_VERSION = 2
_MARKER = "_winback_source.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [x.strip("/") for x in parts[1:]])


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder; an error when none is set.

    Spark keeps a session's own checkpoints in a folder with a random name
    inside it; tables that outlive the session lie beside that one.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            d = sc.getCheckpointDir()
    if not d and sc.master.startswith("local"):
        # a single-machine session: a fresh private folder serves as the shared one
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="winback-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return str(sc._jvm.org.apache.hadoop.fs.Path(d).getParent().toString())


def table_root(spark: SparkSession, *inputs: str, root: str | None = None) -> str:
    """A folder for the tables derived from ``inputs`` (one folder per input set)."""
    base = root or join_path(shared_root(spark), "winback-tables")
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return join_path(base, key)


def fingerprint(spark: SparkSession, paths: list[str]) -> dict:
    """Size and modification time of each input path that exists."""
    out = {}
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            st = fs.getFileStatus(p)
            out[path] = [int(summary.getLength()), int(st.getModificationTime())]
    return out


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def stored(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    inputs: list[str],
    refresh: bool = False,
    partition_by: list[str] | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return the table stored at ``path``, building and writing it first if needed.

    The table is rebuilt when ``refresh`` is set, when it is absent or
    incomplete, or when its ``inputs`` or ``settings`` changed.
    """
    marker = join_path(path, _MARKER)
    state = {"inputs": fingerprint(spark, inputs), "settings": settings or {}, "version": TABLE_VERSION}
    text = read_text(spark, marker) if path_exists(spark, join_path(path, "_SUCCESS")) else None
    found = json.loads(text) if text else {}
    if refresh or {k: found.get(k) for k in state} != state:
        table = write_table(build(), path, partition_by)
        write_text(spark, marker, json.dumps({**state, "schema": table.schema.jsonValue()}))
        return table
    return spark.read.schema(StructType.fromJson(found["schema"])).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a reader of the written table.

    The reader knows the schema, so that a table without rows, which has no files, can be read.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_step(df: DataFrame) -> DataFrame:
    """``df`` written once under a new name, for later steps of a job that each read some of its columns."""
    return write_table(df, join_path(shared_root(df.sparkSession), "steps", uuid.uuid4().hex))
