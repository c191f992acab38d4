"""Queries that write, read, audit and expire raw batches in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import feed, raw_lines
from orderlake.plans.retention import expire_batches
from orderlake.queries import inputs, sql
from orderlake.schemas import MESSAGE_COLUMNS
from orderlake.sources.exports import read_export

# Batch ID range covering one week (start inclusive, end exclusive).
WEEK_TO_REPLAY = ("20250310", "20250317")


def land_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all messages to the landing zone, rewrite the latest batch, and read them back."""
    landing = inputs.Sandbox(spark).landing
    messages_df = inputs.messages(spark, data_dir)
    landing.write(messages_df)
    landing.write(
        messages_df.filter(
            F.col("batch") == feed.get_latest_batch(messages_df).scalar()
        )
    )
    return landing.read().select(*MESSAGE_COLUMNS, "batch")


LAND_ORDER_BATCHES_SQL = f"SELECT {sql.FIELDS}, batch FROM order_messages"


def scan_batch_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week of messages, scanning only the matching batch partitions."""
    landing = inputs.create_landed_sandbox(spark, data_dir).landing
    start, end = WEEK_TO_REPLAY
    selected_batches = [batch for batch in landing.batches() if start <= batch < end]
    return landing.read(selected_batches).select(*MESSAGE_COLUMNS, "batch")


SCAN_BATCH_PARTITION_SQL = f"""
WITH {sql.LANDED_CTE}
SELECT {sql.FIELDS}, batch FROM landed WHERE batch >= '20250310' AND batch < '20250317'
"""


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that lose data on load, by file and line number, for the producer to fix."""
    return raw_lines.rejected_lines(read_export(spark, data_dir, "landing_lines"))


LANDING_REJECTS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT batch, file_name, line_no,
    CASE WHEN object IS NULL THEN 'broken_line' ELSE 'amount_mistyped' END AS reason,
    length(line_text) AS line_length
FROM lines
WHERE object IS NULL OR json_type(object, '$.amount') IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY')
"""


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each observed field and type, when it appeared, and whether it matches the schema."""
    return raw_lines.schema_drift(read_export(spark, data_dir, "landing_lines"))


LANDING_SCHEMA_DRIFT_SQL = f"""
WITH {sql.LINES_CTE}, fields AS (
    SELECT DISTINCT batch, file_name, line_no, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM lines, json_each(object) AS field
)
SELECT field_name, json_type, count(*) AS line_count,
    min(batch) AS first_batch, max(batch) AS last_batch,
    list_contains(string_split('{sql.FIELDS}', ', '), field_name)
        AND json_type IN ('null', if(field_name = 'amount', 'number', 'string')) AS expected
FROM fields GROUP BY field_name, json_type
"""


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire raw batches older than 30 days, unless uncommitted, and return the retention log."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir, original_files=True)
    sandbox.lake.commits.replace(read_export(spark, data_dir, "batch_commits"))
    expire_batches(sandbox.lake, sandbox.landing, inputs.AS_OF, sandbox.discard)
    return sandbox.lake.retention_log.read().drop("as_of")


RAW_RETENTION_SQL = f"""
SELECT batch,
    CASE WHEN {sql.batch_time("batch")} < TIMESTAMP '2025-04-07 12:00:00' - INTERVAL 30 DAY
        THEN if(batch IN (SELECT batch FROM batch_commits), 'expired', 'held')
        ELSE 'kept' END AS state,
    count(DISTINCT file_name) AS files, count(*) AS line_count
FROM landing_lines GROUP BY batch
"""
