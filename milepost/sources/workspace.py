"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources.files import write_by_folder
from milepost.sources.storage import Storage

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If none is set, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="milepost-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, *, by: Sequence[str] = (), path: str | None = None
) -> DataFrame:
    """Compute a DataFrame once, save it to shared storage and truncate its lineage.

    Inside a `scratch_space`, or when given a new directory `path`, the data is written as Parquet. It is partitioned
    by the flag or label columns in `by`, so that filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = _scratch_folder.get()
    if scratch_dir is None and path is None:
        get_checkpoint_dir(spark)
        return df.checkpoint()
    path = path or f"{scratch_dir}/{uuid4().hex}"
    if by:
        write_by_folder(df, path, list(by))
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Send `materialize` output to a scratch directory that is deleted on exit, so repeated runs do not leak files."""
    work_dir = work_folder(spark, "scratch")
    with Storage(spark, work_dir).draft_folder(work_dir) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
