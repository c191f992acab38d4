"""Tests for token files: lossless round trips, near-entropy compression and corruption detection."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from orderlake.llm import queries, rans
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokens import Vocabulary
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    serialize_token_ids,
    reference_token_ids,
    prose,
    stored_rows,
    table,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def generate_zipf_ids(count: int, vocab_size: int = 200_000) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % vocab_size).astype(
        np.uint32
    )


@pytest.mark.parametrize("distinct", [1, 2, 200_000])
@pytest.mark.parametrize(
    "count", [1, 63, 64, 65, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 1]
)
def test_rans_round_trip_preserves_ids(count, distinct):
    ids = generate_zipf_ids(count, distinct)
    freq_table = rans.FrequencyTable.fit(ids)
    deserialized_table = rans.FrequencyTable.from_bytes(freq_table.to_bytes())
    assert np.array_equal(
        rans.decode(rans.encode(ids, freq_table), deserialized_table), ids
    )


def test_blocks_decode_independently_and_compress_near_entropy():
    ids = generate_zipf_ids(4 * rans.BLOCK_IDS)
    freq_table = rans.FrequencyTable.fit(ids)
    blocks = rans.encode(ids, freq_table)
    assert np.array_equal(
        rans.decode(blocks[::-2], freq_table), ids.reshape(4, -1)[::-2].ravel()
    )
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        sum(map(len, blocks)) < 1.02 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


@pytest.mark.parametrize("place", [0, 5, 10, 600])
def test_detects_bit_flips_and_truncation(place):
    ids = generate_zipf_ids(5000)
    freq_table = rans.FrequencyTable.fit(ids)
    (block,) = rans.encode(ids, freq_table)
    flipped = bytearray(block)
    flipped[place] ^= 4
    for corrupt_block in (bytes(flipped), block[:place]):
        with pytest.raises(rans.CorruptTokenFile):
            rans.decode([corrupt_block], freq_table)
    with pytest.raises(rans.CorruptTokenFile):
        rans.FrequencyTable.from_bytes(freq_table.to_bytes()[:place])


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, vocabulary, tmp_path, at_scale
):
    docs = make_edge_case_documents() + make_documents(
        prose(seed, 200) for seed in range(60)
    )
    write_token_files(
        table(spark, docs), str(tmp_path), vocabulary, segment_tokens=1000
    )
    actual = collect_tuples(read_token_files(spark, str(tmp_path)).orderBy("start"))
    doc_ids, starts, lengths, ids = zip(*actual)

    expected = [
        (
            row["doc_id"],
            serialize_token_ids(reference_token_ids(vocabulary, row["text"])),
        )
        for row in docs
    ]
    assert_rows_equal(zip(doc_ids, ids), expected)
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()
    for min_id, max_id in ((7, 7), (30, 904), (905, 906), (100, 200)):
        expected_in_range = [row for row in actual[:-2] if min_id <= row[0] <= max_id]
        assert_rows_equal(
            read_token_files(spark, str(tmp_path), between=(min_id, max_id)),
            expected_in_range,
        )

    min(Path(tmp_path, "segments").glob("*.parquet")).unlink()
    with pytest.raises(rans.CorruptTokenFile, match="manifest"):
        read_token_files(spark, str(tmp_path))


def test_range_read_returns_document_from_later_block(spark, vocabulary, tmp_path):
    docs = make_documents([prose(0, 60_000), "the end"])
    write_token_files(table(spark, docs), str(tmp_path), vocabulary)
    long_tokens, short_tokens = (
        reference_token_ids(vocabulary, row["text"]) for row in docs
    )
    result_df = read_token_files(spark, str(tmp_path), between=(1, 1))
    assert_rows_equal(
        result_df,
        [(1, len(long_tokens), len(short_tokens), serialize_token_ids(short_tokens))],
    )


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, vocabulary, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(table(spark, []), str(tmp_path), vocabulary)


def test_token_file_index_query_matches_reference(spark, small_export, vocabulary):
    expected, offset = [], 0
    for row in sorted(stored_rows(small_export), key=lambda row: row["doc_id"]):
        ids = reference_token_ids(vocabulary, row["text"])
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        offset += len(ids)
    assert_rows_equal(queries.token_file_index(spark, small_export), expected)
