"""Where jobs write their tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for checkpoints, reachable from every executor).
Each job run writes into a fresh folder of its own, so a run never overwrites
or deletes anything it did not make; only a stream returns to its folder. Reading a written table back cuts the
lineage: a lost executor then costs a re-read of parquet, not a recomputation
of the whole job.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from retailscope import __version__

OUTPUT_SUBDIR = "retailscope"

_built_lock = threading.RLock()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting (a laptop or a test) gets a
    fresh folder of its own, recorded in the session. On a cluster the
    setting is required: a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder to write their tables"
            )
        app = spark.sparkContext.applicationId
        with _built_lock:
            if app not in _local_roots:
                _local_roots[app] = tempfile.mkdtemp(prefix="retailscope-")
            root = _local_roots[app]
    return root.rstrip("/")


_local_roots: dict[str, str] = {}


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no other run uses, under the shared folder."""
    path = f"{shared_root(spark)}/{OUTPUT_SUBDIR}/{job}/{uuid.uuid4().hex}"
    for made in getattr(_passing, "open", []):
        made.append(path)
    return path


_passing = threading.local()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`new_run_dir` gave out inside this block when it ends. Nothing may read them afterwards."""
    made: list[str] = []
    _passing.open = [*getattr(_passing, "open", []), made]
    try:
        yield
    finally:
        _passing.open = _passing.open[:-1]
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Partitions whose files a task keeps open at a time.
OPEN_PARTITIONS = 20


@contextmanager
def _setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Give a setting of the session another value inside this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks write the rows of a few partitions side by side; they sort whole rows only if there are more."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


def passing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark remove the shuffle files of each query begun inside this block as soon as the query ends."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), compression: str | None = None) -> None:
    """Write ``df`` as parquet to a new location; fails if it already exists.

    ``compression`` names a codec other than the session's; ``zstd`` suits tables full of ids.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        with _unsorted_writes(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_table`, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


_FILE = re.compile(r"path=(.*?); isDirectory=(true|false);(?: length=(\d+);)?.*?modification_time=(\d+)")


def _entries(spark: SparkSession, path: str) -> list[tuple[str, ...]]:
    """Path, folder or not, length and time of what lies in a folder (or of the file itself); nothing if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return []
    return _FILE.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(store.listStatus(where)))  # one call for all files


def data_files(spark: SparkSession, *paths: str) -> dict[str, str]:
    """The data files of these tables, each with a stamp that changes when it is rewritten. Lists them without a Spark job."""
    found, open_paths = {}, list(paths)
    while open_paths:
        for path, is_folder, *stamp in _entries(spark, open_paths.pop()):
            if not path.rpartition("/")[2].startswith(("_", ".")):
                if is_folder == "true":
                    open_paths.append(path)
                else:
                    found[path] = ";".join(stamp)
    return found


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    return [found.rpartition("/")[2] for found, *_ in _entries(spark, path)]


def source_state(spark: SparkSession, *paths: str) -> str:
    """Changes when a data file of these tables is added, removed or rewritten."""
    return hashlib.sha256(repr(sorted(data_files(spark, *paths).items())).encode()).hexdigest()


def built_once(spark: SparkSession, job: str, sources: Sequence[str], build) -> str:
    """The folder of a derived table; ``build(folder)`` writes it unless it's there for this state of its sources.

    Several reports read the same derived table (the sales fact, the parsed
    offers, the funnel events). It is written once to the shared folder, and
    later reports read it, also those of other applications. When files of the
    ``sources``, the paths of the tables it is made from, or the version of this
    library have changed, it is built anew. A finished build is noted as an
    empty folder under ``finished``; an interrupted one is never read.
    """
    state = "\n".join([__version__, *sources, source_state(spark, *sources)])
    notes = f"{shared_root(spark)}/{OUTPUT_SUBDIR}/finished/{job}-{hashlib.sha256(state.encode()).hexdigest()[:32]}"
    with _built_lock:
        if not _entries(spark, notes):
            path = new_run_dir(spark, job)
            build(path)
            note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{notes}/{path.rpartition('/')[2]}")
            note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(note)
        # the same one for all readers if two applications built the table at once
        run = min(path.rpartition("/")[2] for path, *_ in _entries(spark, notes))
        return f"{shared_root(spark)}/{OUTPUT_SUBDIR}/{job}/{run}"


def stream_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder of a streaming job (its checkpoint and tables) for this source.

    It depends on the job and the source alone, so a run in a new process
    resumes from the checkpoint and processes only what arrived since.
    """
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{OUTPUT_SUBDIR}/{job}/{source}"
