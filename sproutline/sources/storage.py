"""Shared file system utilities: marker files, scratch directories and materialized DataFrames."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The directory of the innermost active ``scratch_scope``.
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can access."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each file at or under ``path``, including files Spark skips."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    # Hadoop's recursive listing also fetches permissions, which locally spawns a process per file.
    pending_paths, sizes = [hadoop_path], {}
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                sizes[status.getPath().toString()] = status.getLen()
    return sizes


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which prefixes the paths from ``get_file_sizes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_file_uri(spark: SparkSession, path: str) -> str:
    """Convert a path from ``qualify_path`` to the URI form used in ``_metadata.file_path``."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, or all files under a directory, into ``target``. Rerun if interrupted."""
    root = qualify_path(spark, source)
    for path in get_file_sizes(spark, source) if exists(spark, source) else ():
        relative_path = path.removeprefix(root).lstrip("/") or root.rpartition("/")[2]
        (fs, src), (_, dst) = _get_filesystem_and_path(
            spark, path
        ), _get_filesystem_and_path(spark, f"{target}/{relative_path}")
        if not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
            raise OSError(f"{path} could not be moved to {target}.")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def read_first_bytes(spark: SparkSession, path: str, size: int = 2**20) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text, or return an empty string if it does not exist."""
    return read_first_bytes(spark, path).decode() if exists(spark, path) else ""


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file with ``text``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sproutline-"))
    return context.getCheckpointDir()


@functools.cache
def _get_run_dir(spark: SparkSession, shared: str) -> str:
    run_dir = f"{shared.rstrip('/')}/sproutline-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    # Intermediate results contain personal data, so delete the directory when the run ends.
    fs.deleteOnExit(hadoop_path)
    return run_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when its scope or the application ends."""
    parent = _SCRATCH_SCOPE.get() or _get_run_dir(spark, get_checkpoint_dir(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and intermediate results created in this context."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCRATCH_SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        fs, hadoop_path = _get_filesystem_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and read it back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the table has
    a known size for join planning and supports column pruning in later steps.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping or joining by ``key`` avoids a shuffle.

    Each task writes one file per bucket it has rows for, so this suits a few large rows.
    """
    spark = rows.sparkSession
    table_name = f"sproutline_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = rows.write.bucketBy(
        min(int(spark.conf.get(name)) for name in limit_settings), key
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "step"))
    try:
        return spark.table(table_name)
    finally:
        # Safe to drop: files and buckets are already resolved, and external table data is kept.
        spark.sql(f"DROP TABLE {table_name}")


def keeps_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its intermediates."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(rows.sparkSession, "step")
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(step(rows, *args, **kwargs), result_path)

    return wrapper
