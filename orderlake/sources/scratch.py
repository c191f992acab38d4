"""Scratch space on shared storage, where intermediate results survive executor loss.

This is the only module that deletes anything, and only within directories this process created.
"""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.files import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_PROCESS_DIR_NAME = f"orderlake-{uuid.uuid4().hex}"
# Spark chooses broadcast joins by file size. Dictionary encoding can pack any number of rows into
# a small file, whereas Snappy alone compresses by about 20x at most.
_NO_DICTIONARY_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "snappy",
}
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


class ScratchDir(FileSystem):
    """A unique scratch directory for a single job.

    As a context manager it is removed on exit. Otherwise it persists until :meth:`remove_all`, so
    that DataFrames reading from it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._parent = f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}"
        self._root = f"{self._parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self._root)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove(self._root)

    @classmethod
    def remove_all(cls, spark: SparkSession) -> None:
        """Remove all of this process's scratch directories. Call only when no results are in use."""
        scratch = cls(spark, "clean-up")
        scratch._remove(scratch._parent)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this scratch directory."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame, bulky: bool = False) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back.

        This truncates its lineage and gives Spark a size estimate, so it is broadcast in a join
        only if it is small. ``bulky`` uses stronger compression, which understates that size.
        """
        path = self.path(f"kept/{uuid.uuid4().hex}")
        df.write.options(
            **(COMPACT_WRITE_OPTIONS if bulky else _NO_DICTIONARY_WRITE_OPTIONS)
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count observed during the write."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, F.count("*").alias("rows")))
        return materialized_df, observation.get["rows"]

    def all_kept(self, schema: StructType) -> DataFrame:
        """Read all DataFrames materialized in this directory so far in a single scan."""
        return self.spark.read.schema(schema).parquet(
            self.path("kept"), recursiveFileLookup=True
        )

    def discard(self, path: str) -> None:
        """Delete a path inside this scratch directory. Raise ``PermissionError`` for any other."""
        if not path.startswith(f"{self._root}/") or ".." in path[
            len(self._root) :
        ].split("/"):
            raise PermissionError(f"{path} was not made by this job")
        self._remove(path)

    def _remove(self, scratch_path: str) -> None:
        self._system.delete(self._path(scratch_path), True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch space so it can be reused without recomputation."""
    return ScratchDir(df.sparkSession, "rows").keep(df)
