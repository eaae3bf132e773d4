"""Round-trip tests for token files, including simulated file corruption."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tallyhouse.llm import queries
from tallyhouse.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    library_encoder,
    generate_text,
)

TOKENIZER = "byte_bpe_50k.json"
ROWS = EDGE_CASE_DOCUMENTS + [
    (n * 37 % 200 * 2, generate_text(n, n % 90)) for n in range(200)
]


def write(spark, rows, output_dir: Path) -> str:
    write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_path(TOKENIZER), 0, 2000
    )
    return str(output_dir)


def expected_documents() -> list[tuple]:
    rows, start = [], 0
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        token_ids = np.array([*library_encoder(TOKENIZER)(text), 0], "<u4")
        rows.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    return rows


def test_round_trip_across_many_tasks_and_files(spark, tmp_path, as_if_large):
    output_dir = write(spark, ROWS, tmp_path / "a b")
    expected = expected_documents()
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)

    requested_ids = [-9, -5, 0, 0, 1, 2, 4, 398, 9004, None, 1 << 62]
    requested_df = documents(spark, [(doc_id,) for doc_id in requested_ids])
    assert to_multiset(
        read_token_files(spark, output_dir, requested_df)
    ) == to_multiset(
        row for row in expected if row[0] is not None and row[0] in requested_ids
    )

    files = sorted(Path(output_dir).glob("*.zst"))
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(files) > 16
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        r[3] for r in expected
    )


def test_reads_only_requested_frames_and_rejects_overwrite(spark, tmp_path):
    output_dir = write(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40))], tmp_path
    )
    [file] = tmp_path.glob("*.zst")
    content = bytearray(file.read_bytes())
    content[30] ^= 0xFF
    file.write_bytes(content)

    [second_doc] = read_token_files(
        spark, output_dir, documents(spark, [(2,)])
    ).collect()
    assert second_doc.doc_id == 2
    with pytest.raises(Exception, match="Frame 0"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path)


def test_checksums_and_footer_detect_corruption():
    stream = pa.BufferOutputStream()
    content = bytes(range(200))
    writer = SeekableWriter(stream)
    writer.write_frame(content)
    writer.finish(b"note")
    valid_bytes = stream.getvalue().to_pybytes()
    reader = SeekableReader(pa.BufferReader(valid_bytes))
    assert (reader.read_frame(0), reader.note, writer.n_bytes) == (
        content,
        b"note",
        len(valid_bytes),
    )

    with pytest.raises(CorruptFileError, match="checksum"):
        SeekableReader(pa.BufferReader(valid_bytes.replace(b"ABC", b"abc"))).read_frame(
            0
        )
    for corrupt_bytes in (valid_bytes[:-1], valid_bytes[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(corrupt_bytes))


def test_empty_input(spark, tmp_path):
    assert read_token_files(spark, write(spark, [], tmp_path)).collect() == []


def test_sample_documents_are_stored_contiguously(spark, data_dir):
    actual = sorted(queries.stored_token_ids(spark, data_dir).collect())
    assert len(actual) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
