"""File-based tables, partitioned so that an update rewrites only the affected partitions."""

import dataclasses
from collections.abc import Collection, Mapping
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import column_names
from orderlake.sources.files import FileSystem
from orderlake.sources.frames import create_empty_df
from orderlake.sources.partitioning import HIVE_DEFAULT_PARTITION, Partitioning


@dataclasses.dataclass(frozen=True)
class Table:
    """A table stored as a directory of files. Writes return the row count observed while writing.

    Partitioned tables use dynamic partition overwrite, in which Spark swaps directories only
    after every task has succeeded. A failed write therefore leaves the table unchanged, and new
    rows may be computed from existing ones. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partitioning: Partitioning | None = None
    format: str = "parquet"
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def columns(self) -> tuple[str, ...]:
        """The declared column names; empty if the table has no declared schema."""
        return column_names(self.schema or "")

    def with_options(self, options: Mapping[str, str]) -> Self:
        """Return a copy of this table with additional file format options."""
        return dataclasses.replace(self, options={**self.options, **options})

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return FileSystem(self.spark, self.path).exists(self.path)

    def folders(self) -> dict[str, str]:
        """Return a mapping from partition value to directory path."""
        prefix = f"{self.partitioning.name}="
        partition_dirs = {}
        for name in FileSystem(self.spark, self.path).names(self.path):
            if name.startswith(prefix):
                value = unquote(name.removeprefix(prefix))
                partition_dirs["" if value == HIVE_DEFAULT_PARTITION else value] = (
                    f"{self.path}/{name}"
                )
        return partition_dirs

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``: at most one per week or batch."""
        return [
            row[0] for row in df.select(self.partitioning.value()).distinct().collect()
        ]

    def read(self) -> DataFrame:
        """Read all rows. Raise an error if the table does not exist."""
        return self._load(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_dirs = self.folders()
        requested = set(partitions)
        paths = [path for value, path in partition_dirs.items() if value in requested]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.read()
            if len(paths) == len(partition_dirs)
            else self._load(paths, basePath=self.path)
        )

    def read_as_stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) using the merged schema of their files."""
        inferred_table = dataclasses.replace(self, schema=None).with_options(
            {"mergeSchema": "true"}
        )
        if not self.partitioning:
            return inferred_table.read()
        existing_partitions = [
            name for name in self.folders() if partitions is None or name in partitions
        ]
        return (inferred_table if existing_partitions else self).read_partitions(
            existing_partitions
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value.

        This avoids writing many small files per task, while still splitting a skewed partition
        across multiple tasks.
        """
        with_partition_df = df.withColumn("_partition", self.partitioning.value())
        return with_partition_df.hint("rebalance", "_partition").drop("_partition")

    def append(self, df: DataFrame) -> int:
        """Append rows as new files."""
        return self._write(df, "append")["rows"]

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema."""
        if self.partitioning:
            return self.replace_partitions(df, self.folders())
        return self._write(df, "overwrite")["rows"]

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        scattered: bool | None = None,
    ) -> int:
        """Overwrite the partitions present in ``df`` and those listed in ``partitions``.

        Spark skips partitions that receive no rows, which would leave stale revenue for a refunded
        order. Listed partitions that receive no rows are overwritten with an empty file.

        If ``scattered`` is true (every task holds rows of every partition), rows are rebalanced
        first. This is the default for derived partitions such as weeks, but not for batches.
        """
        metrics = self._write(df, "overwrite", scattered)
        if stale_partitions := set(partitions) - set(metrics["partitions"]):
            empty_df = create_empty_df(
                self.spark, df.drop(self.partitioning.name).schema
            )
            for value, path in self.folders().items():
                if value in stale_partitions:
                    empty_df.write.save(path, self.format, "overwrite", **self.options)
        return metrics["rows"]

    def replace_keys(
        self, keys_df: DataFrame, updates_df: DataFrame, partitions: Collection[str]
    ) -> int:
        """Delete rows matching ``keys_df`` from the given partitions, and insert ``updates_df``."""
        existing_df = self.read_partitions(partitions).alias("stored")
        delete_keys_df = keys_df.alias("wanted")
        join_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"wanted.{key}"))
            for key in keys_df.columns
        ]
        unmatched_df = existing_df.join(delete_keys_df, join_conditions, "left_anti")
        return self.replace_partitions(unmatched_df.unionByName(updates_df), partitions)

    def _load(self, paths: str | list[str], **options: str) -> DataFrame:
        df = self.spark.read.load(
            paths, self.format, self.schema, **self.options, **options
        )
        partitioning = self.partitioning
        if partitioning and partitioning.derive:
            df = df.drop(partitioning.name)
        elif partitioning:
            # Spark reads an empty partition value back as null.
            df = df.withColumn(partitioning.name, partitioning.value())
        return df.select(*self.columns) if self.schema else df

    def _write(self, df: DataFrame, mode: str, scattered: bool | None = None) -> dict:
        """Write ``df`` and return the row count and, if partitioned, the ``partitions`` written."""
        partitioning = self.partitioning
        observation = Observation()
        row_count = F.count("*").alias("rows")
        if not partitioning:
            writer = df.observe(observation, row_count).write
        else:
            if scattered or (scattered is None and partitioning.derive):
                df = self.gathered(df)
            df = df.withColumn(partitioning.name, partitioning.value())
            df = df.observe(
                observation,
                row_count,
                F.collect_set(partitioning.name).alias("partitions"),
            )
            writer = df.write.partitionBy(partitioning.name).option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.save(self.path, self.format, mode, **self.options)
        return observation.get
