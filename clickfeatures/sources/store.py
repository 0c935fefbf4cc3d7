"""A restartable store of cleaned logs in the shared file system.

Each stored copy lives under ``<root>/<key>/attempt-<id>/`` where ``key``
identifies the input files (paths, sizes, modification times), the plan that
reads them, and the run parameters.  Spark's committer writes ``_SUCCESS``
only after every part file is in place, so a copy without it is partial: it
is ignored (never deleted) and a new attempt is written beside it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickfeatures.session import STORED_COMPRESSION


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_fingerprint(df: DataFrame) -> str:
    """Identity of a DataFrame's input: its files' sizes and times, its plan.

    Files are described from one listing per parent folder rather than one
    status call per file, so a log of many thousands of files costs a few
    listings on the driver.
    """
    spark = df.sparkSession
    files = set(df.inputFiles())
    by_parent: dict[str, list[str]] = {}
    for f in files:
        by_parent.setdefault(f.rsplit("/", 1)[0], []).append(f)
    h = hashlib.sha256()
    jvm = spark.sparkContext._jvm
    for parent in sorted(by_parent):
        fs, p = _fs(spark, parent)
        wanted = {fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f)).toString() for f in by_parent[parent]}
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().toString()):
            name = fs.makeQualified(st.getPath()).toString()
            if name in wanted:
                h.update(f"{name}|{st.getLen()}|{st.getModificationTime()}\n".encode())
        h.update(f"{parent}|{len(wanted)}\n".encode())
    h.update(df.schema.json().encode())
    h.update(plan_text(df).encode())
    return h.hexdigest()[:24]


def only_files(df: DataFrame) -> bool:
    """Whether every row comes from files, none from memory or a database."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    texts = [leaves.apply(i).toString().strip() for i in range(leaves.size())]
    return all(re.fullmatch(r"Relation.* (parquet|orc|csv|json|text)", text, re.DOTALL) for text in texts)


def plan_text(df: DataFrame) -> str:
    """The analysed plan without the per-session expression ids.

    Unlike ``semanticHash``, this is the same in every session for the same
    reads, filters and projections, so a restarted job finds its stored copy.
    """
    text = df._jdf.queryExecution().analyzed().toString()
    return re.sub(r"#\d+L?", "", text)


def complete_copy(spark: SparkSession, folder: str, prefix: str = "attempt-") -> str | None:
    """The newest subfolder named ``prefix...`` of ``folder`` with a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    best, best_time = None, -1
    for st in fs.listStatus(p):
        if not st.isDirectory() or not st.getPath().getName().startswith(prefix):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(marker):
            t = fs.getFileStatus(marker).getModificationTime()
            if t > best_time:
                best, best_time = st.getPath().toString(), t
    return best


def stored_or_built(
    spark: SparkSession,
    root: str,
    key: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> tuple[DataFrame, bool]:
    """Read the complete stored copy for ``key``, or build, store and read it.

    Returns the DataFrame read back from storage and whether it was reused.
    """
    folder = f"{root.rstrip('/')}/{key}"
    if not refresh:
        found = complete_copy(spark, folder)
        if found:
            return spark.read.parquet(found), True
    target = f"{folder}/attempt-{uuid.uuid4().hex}"
    build().write.parquet(target, compression=STORED_COMPRESSION)
    return spark.read.parquet(target), False
