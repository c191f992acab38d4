"""Parquet scan cost estimation from footer metadata."""

from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the columns that Spark reads in the file scan of a single-table query."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return set(scan.requiredSchema().fieldNames())


def estimate_scan_cost(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    equality_filters: Mapping[str, str],
) -> tuple[int, int]:
    """Estimate the number of files a scan reads rows from and the total bytes it reads.

    The byte count covers all footers, plus the projected columns of each row group whose
    statistics do not allow it to be pruned by ``equality_filters``.
    """

    def can_prune(chunk: pq.ColumnChunkMetaData) -> bool:
        value = equality_filters.get(chunk.path_in_schema)
        stats = chunk.statistics
        if value is None or stats is None:
            return False
        if not stats.has_min_max:
            return stats.num_values == 0
        return not stats.min <= value <= stats.max

    def get_scan_bytes(row_group: pq.RowGroupMetaData) -> int:
        chunks = [row_group.column(index) for index in range(row_group.num_columns)]
        if any(map(can_prune, chunks)):
            return 0
        projected_chunks = [
            chunk for chunk in chunks if chunk.path_in_schema in columns
        ]
        return sum(chunk.total_compressed_size for chunk in projected_chunks)

    def estimate_file_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                footer = pq.read_metadata(pa.BufferReader(content.as_buffer()))
                data_bytes = sum(
                    get_scan_bytes(footer.row_group(i))
                    for i in range(footer.num_row_groups)
                )
                yield pa.record_batch(
                    {"data": [data_bytes], "footer": [footer.serialized_size]}
                )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "content"
    )
    costs = files.mapInArrow(estimate_file_costs, "data bigint, footer bigint")
    total_bytes = F.zeroifnull(F.sum(F.col("data") + F.col("footer")))
    return tuple(costs.agg(F.count_if(F.col("data") > 0), total_bytes).first())
