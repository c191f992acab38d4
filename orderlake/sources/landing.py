"""The landing zone: one JSON line per message, in directories named ``batch=<id>``.

A file is stored directly in its batch directory, or as part files in a ``file_name=<name>`` subdirectory.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.json_lines import is_blank, with_parsed_json
from orderlake.sources.files import FileSystem
from orderlake.sources.frames import create_empty_df
from orderlake.sources.partitioning import BY_BATCH, HIVE_DEFAULT_PARTITION
from orderlake.sources.tables import Table

_LINES_SCHEMA = "line_text string, batch string"
_TEXT_OPTIONS = {"lineSep": "\n"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", **_TEXT_OPTIONS}
# By default a file stream ignores files more than a week older than the newest it has seen, so it
# would miss a directory that is moved in late.
_MAX_FILE_AGE = "36500d"


def with_parsed_message(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``parsed``: a struct of the nine fields, or null if malformed."""
    return with_parsed_json(lines_df, schemas.MESSAGE)


def _percent_decode(text: Column) -> Column:
    """Decode the ``%`` escapes that Spark adds to paths and directory names."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def _with_lineage(lines_df: DataFrame) -> DataFrame:
    """Add percent-decoded ``batch`` and ``source_file`` columns derived from the file path."""
    path = F.col(_FILE_PATH_COLUMN)
    path_suffix = F.substring_index(path, "/batch=", -1)
    encoded_batch = F.substring_index(path_suffix, "/", 1)
    batch = F.replace(
        _percent_decode(_percent_decode(encoded_batch)), F.lit(HIVE_DEFAULT_PARTITION)
    )

    is_part_file = path_suffix.contains("/file_name=")
    parts_dir = F.substring_index(
        F.substring_index(path_suffix, "/file_name=", -1), "/", 1
    )
    file_name = F.when(is_part_file, _percent_decode(parts_dir)).otherwise(
        F.substring_index(path, "/", -1)
    )
    path_prefix = F.left(path, F.length(path) - F.length(path_suffix))
    normalized_path = F.concat(
        _percent_decode(path_prefix), "batch", F.lit("/"), _percent_decode(file_name)
    )
    needs_normalization = (
        path.contains("%") | path.contains("/file_name=") | (F.col("batch") == "")
    )
    with_batch_df = lines_df.withColumn("batch", batch)
    return with_batch_df.withColumn(
        "source_file", F.when(needs_normalization, normalized_path).otherwise(path)
    )


def to_bronze(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a bronze row with lineage. Malformed lines yield nine nulls."""
    # ``inline`` blocks predicate pushdown, which would otherwise parse the line again.
    return with_parsed_message(lines_df.filter(~is_blank(F.col("line_text")))).select(
        F.inline_outer(F.array("parsed")),
        "batch",
        "source_file",
        F.current_timestamp().alias("ingested_at"),
    )


class LandingZone:
    """A landing directory. Reading a missing one raises an error rather than returning no rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.lines = Table(
            spark, self.path, _LINES_SCHEMA, BY_BATCH, "text", _TEXT_OPTIONS
        )

    def batches(
        self, predicate: Callable[[str], bool] = lambda _batch: True
    ) -> list[str]:
        """List the landed batch IDs, oldest first, skipping directories with no data files.

        Files are listed only for batches that match ``predicate``.
        """
        self._require_folder()
        fs = FileSystem(self.spark, self.path)
        batch_dirs = self.lines.folders()
        return sorted(
            batch
            for batch in filter(predicate, batch_dirs)
            if fs.holds_data(batch_dirs[batch])
        )

    def read_lines(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read ``line_text``, ``batch`` and ``source_file`` for the given batches (default: all)."""
        self._require_folder()
        batch_dirs = self.lines.folders()
        selected_batches = (
            batch_dirs.keys() if batches is None else batch_dirs.keys() & set(batches)
        )
        if not selected_batches:
            return create_empty_df(self.spark, f"{_LINES_SCHEMA}, source_file string")
        reader = self.spark.read.schema("line_text string").options(
            **_RECURSIVE_READ_OPTIONS
        )
        return _with_lineage(
            reader.text([batch_dirs[batch] for batch in sorted(selected_batches)])
        )

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read messages from the given batches (default: all) with the bronze schema."""
        return to_bronze(self.read_lines(batches))

    def stream(self, max_bytes_per_trigger: int) -> DataFrame:
        """Stream messages from files as they land, with the bronze schema."""
        self._require_folder()
        reader = self.spark.readStream.schema("line_text string").options(
            maxBytesPerTrigger=max_bytes_per_trigger,
            maxFileAge=_MAX_FILE_AGE,
            **_RECURSIVE_READ_OPTIONS,
        )
        return to_bronze(_with_lineage(reader.text(f"{self.path}/batch=*")))

    def write(self, messages_df: DataFrame) -> int:
        """Write messages as JSON lines, overwriting only the batches present in the input."""
        json_line = F.to_json(F.struct(*schemas.MESSAGE_COLUMNS))
        return self.write_lines(messages_df.withColumn("line_text", json_line))

    def write_lines(self, lines_df: DataFrame) -> int:
        """Write raw lines partitioned by batch, letting Spark choose the number of files."""
        return self.lines.replace_partitions(lines_df.select("line_text", "batch"))

    def restore_files(self, archive_df: DataFrame) -> None:
        """Restore archived lines under their original file names and in their original order.

        Use this when lineage must reference the original files. Each becomes a directory of part
        files, so large files can be written in parallel. Previously landed files are overwritten.
        """
        sort_columns = ["batch", "file_name", "line_no"]
        (
            archive_df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .select("batch", "file_name", "line_text")
            .write.partitionBy("batch", "file_name")
            .options(partitionOverwriteMode="dynamic", **_TEXT_OPTIONS)
            .save(self.path, "text", "overwrite")
        )

    def _require_folder(self) -> None:
        if not self.lines.exists():
            raise FileNotFoundError(f"there is no landing area at {self.path}")
