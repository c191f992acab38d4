"""Tests for reading, writing and expiring raw batches in the landing zone."""

from datetime import timedelta
from pathlib import Path

import pytest

from orderlake import schemas
from orderlake.plans.bookmark import commit_batches
from orderlake.plans.retention import expire_batches
from orderlake.queries import building_blocks, inputs, layers, streams
from tests.builders import (
    at,
    batch,
    bronze,
    snapshot_data_files,
    make_df,
    write_landing_file,
    line,
    message,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    collect_tuples,
    values,
)


def read_non_null_fields(landing, text: str) -> list[dict]:
    """Write ``text`` to a landing file and return the non-null fields of each parsed message."""
    write_landing_file(landing, batch(1), text)
    rows = collect_dicts(landing.read().select(*schemas.MESSAGE_COLUMNS))
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


# The malformed lines are synthetic test data.
LINE_PARSING_CASES = {
    '{"order_id": "a", "amount": 2}': [{"order_id": "a", "amount": 2.0}],
    '{"order_id": "a", "amount": "2.5", "zone": " N"}': [
        {"order_id": "a", "zone": " N"}
    ],
    '{"amount": {"zone": "inner"}, "order_id": "a"}': [{"order_id": "a"}],
    '{"customer_id": 17, "Zone": "N", "tip": [1]}': [{"customer_id": "17"}],
    '  {"zone": "Caf\\u00e9", "status": null}\r': [{"zone": "Café"}],
    '{"order_id": "a", "amou': [{}],
    '{"order_id": "a"}{"order_id": "b"}': [{}],
    '{"order_id":"a","amount":5},"customer_email":"ann@example.com"': [{}],
    '{"order_id":"a"},"closed":true} junk': [{}],
    '{"order_id":"a"},{"_seal":"1"}]} junk': [{}],
    '{"order_id":"a"},{"order_id":"b"}': [{}],
    '{"order_id":"a"}],"list":[{"order_id":"b"}': [{}],
    '[{"order_id": "a"}]': [{}],
    "{'order_id': 'a'}": [{}],
    "502 Bad Gateway": [{}],
    " \t": [],
}


@pytest.mark.parametrize(("text", "expected"), LINE_PARSING_CASES.items())
def test_read_tolerates_malformed_lines(landing, text, expected):
    assert read_non_null_fields(landing, text) == expected


def test_read_raises_on_missing_landing_zone_but_allows_empty(landing):
    with pytest.raises(FileNotFoundError):
        landing.read()
    Path(landing.path).mkdir()
    assert landing.read().isEmpty()


def test_empty_batch_directory_is_ignored(landing):
    Path(landing.path, f"batch={batch(2)}").mkdir(parents=True)
    assert landing.read().isEmpty()
    write_landing_file(landing, batch(1), line("a"))
    assert landing.batches() == [batch(1)]


def test_numeric_batch_id_is_read_as_string(landing):
    write_landing_file(landing, "007", line("a"))
    assert values(landing.read(), "batch") == ["007"]


def test_read_scans_only_selected_batches(landing):
    write_landing_file(landing, batch(1), line("a"))
    expected_path = write_landing_file(landing, batch(2), line("b"))
    selected_df = landing.read([batch(2), batch(3)])
    assert selected_df.inputFiles() == [f"file://{expected_path}"]
    assert collect_tuples(selected_df.select("order_id", "source_file")) == [
        ("b", f"file:{expected_path}")
    ]


def test_rewriting_batch_overwrites_only_its_partition(spark, landing):
    landing.write(bronze(spark, message("a"), message("b", batch=batch(2))))
    first_batch_dir = landing.lines.folders()[batch(1)]
    files_before = snapshot_data_files(first_batch_dir)
    landing.write(bronze(spark, message("c", batch=batch(2))))
    assert values(landing.read(), "order_id") == ["a", "c"]
    assert snapshot_data_files(first_batch_dir) == files_before


def test_restore_splits_large_file_and_preserves_name_and_line_order(
    spark, landing, at_scale
):
    archived_lines = [
        ("b", "x y.json", number, f"é{number}") for number in range(100, 0, -1)
    ]
    landing.restore_files(make_df(spark, schemas.LANDING_LINES, archived_lines))
    parts = [
        content for _, content in sorted(snapshot_data_files(landing.path).items())
    ]
    assert len(parts) > 1
    assert b"".join(parts).decode().split() == [
        f"é{number}" for number in range(1, 101)
    ]
    source_files = set(values(landing.read_lines(), "source_file"))
    assert source_files == {f"file:{landing.path}/batch=b/x y.json"}


def test_restore_prevents_path_traversal(spark, landing, tmp_path):
    landing.restore_files(
        make_df(spark, schemas.LANDING_LINES, [("b", "../../x.json", 1, "")])
    )
    (path,) = snapshot_data_files(str(tmp_path))
    assert path.startswith("landing/batch=b/file_name=")


@pytest.mark.parametrize("query", [layers.bronze_orders, streams.stream_ingest])
def test_bronze_contains_every_message_with_lineage(spark, awkward_export, query):
    bronze_df = query(spark, awkward_export)
    messages_df = bronze_df.drop("source_file", "ingested_at")
    assert_matches_sql(
        messages_df, building_blocks.SCAN_LANDING_JSON_SQL, awkward_export
    )
    lineage_df = bronze_df.selectExpr(
        "order_id", "substring_index(source_file, '/', -2) AS source_file"
    )
    assert_matches_sql(lineage_df, building_blocks.ADD_LINEAGE_SQL, awkward_export)
    assert None not in values(bronze_df, "ingested_at")


def test_retention_expires_only_old_committed_batches(spark):
    sandbox = inputs.Sandbox(spark)
    for number in range(4):
        write_landing_file(sandbox.landing, batch(number), line("a"), "")
    commit_batches(sandbox.lake, [batch(0), batch(2), batch(3)], "run")
    expected_files = snapshot_data_files(sandbox.landing.path)
    # Batch 2 is exactly as old as the retention period.
    as_of = at(days=2, hours=-9) + timedelta(days=30)

    report_df = expire_batches(sandbox.lake, sandbox.landing, as_of, sandbox.discard)
    states = ["expired", "held", "kept", "kept"]
    assert_rows_equal(
        report_df, [(batch(number), state, 1, 2) for number, state in enumerate(states)]
    )
    assert_rows_equal(sandbox.lake.retention_log.read().drop("as_of"), report_df)
    del expected_files[f"batch={batch(0)}/orders.json"]
    assert snapshot_data_files(sandbox.landing.path) == expected_files
    assert (
        values(
            expire_batches(sandbox.lake, sandbox.landing, as_of, sandbox.discard),
            "state",
        )
        == states[1:]
    )
