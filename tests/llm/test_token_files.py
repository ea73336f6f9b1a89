"""Tests for bit-packed token files: lossless round trips and random access."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from revwatch.llm.corpus import read_corpus
from revwatch.llm.token_files import (
    read_token_files,
    run_token_files,
    write_token_files,
)
from revwatch.llm.token_format import TokenReader, TokenWriter, id_bit_width, pack_bits
from revwatch.session import setting
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, reference_token_ids, make_edge_case_rows


def test_ids_are_packed_lsb_first_at_minimum_bit_width():
    assert [id_bit_width(n) for n in (0, 1, 2, 31_999, 49_407, 65_536)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    assert pack_bits(np.array([0b101, 0b011, 0b111]), 3) == bytes(
        [0b11_011_101, 0b1, 0]
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
def test_range_reads_round_trip_at_any_bit_width(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 45)
    stream = io.BytesIO()
    writer = TokenWriter(stream, width, block_ids=19)
    writer.append([7, None], [20, 3], ids[:23])
    writer.append([-1], [22], ids[23:])
    assert writer.finish() == 3
    reader = TokenReader(stream)
    assert reader.doc_ids.tolist() == [7, None, -1]
    assert reader.document(1).tolist() == ids[20:23].tolist()
    for start in range(46):
        for end in range(start, 46, 4):
            assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(0, 46)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "token files"
    docs_df = documents(spark, rows, "start", "file")
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"),
    ):
        manifest = write_token_files(
            docs_df, str(output_dir), file_tokens=100
        ).collect()
    total_bytes = sum(file.stat().st_size for file in output_dir.glob("*.bin"))
    assert len(manifest) > 3 and total_bytes < 2.01 * sum(
        entry.n_tokens for entry in manifest
    )

    (output_dir / "tokens-of-a-lost-task.bin").write_bytes(b"torn")
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(
        (doc_id, *token_ids, 1)
        for (doc_id, _), token_ids in zip(rows, reference_token_ids(rows))
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir))


def test_empty_corpus(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    )
    encoded = [np.array([*ids, 1], "<u4") for ids in reference_token_ids(rows)]
    assert collect_sorted_rows(run_token_files(spark, small_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
