"""Write web pages to WARC archives with a capture index, and read them back by URL."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_records
from tallyhouse.llm.batches import (
    Batches,
    from_rows,
    chunk_batches,
    map_batches,
    to_rows,
)
from tallyhouse.llm.capture_index import find_captures, format_index_line, write_index
from tallyhouse.llm.storage import SharedFolder, part_name
from tallyhouse.llm.warc_records import Page, target_uri
from tallyhouse.llm.words import text_or_empty
from tallyhouse.operators.joins import lookup_join, repartition_by_keys
from tallyhouse.sources.scratch import materialize, scratch_scope

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)
_READ_RANGE_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 3000,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row to a WARC archive and index the captures.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes a response record and the rest become revisit records. ``folder`` must be
    absent or empty. The output is ``archives``, with files capped at roughly ``file_bytes``, and an
    ``index`` with ``block_lines`` captures per block. ``captured_at`` defaults to the current time.

    A null ``html`` is written as an empty payload. A null or empty ``url`` becomes a URN containing
    the ``page_id``. A null ``page_id`` sorts lowest. Every row produces a record, and rows that tie
    for a payload's largest ID are all responses. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_archives, SharedFolder.unused(spark, folder), capture_time, file_bytes
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        *_page_key_columns(pages),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    with scratch_scope(spark):
        originals = materialize(
            hashed_pages.where(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                F.count("*").alias("n"),
            )
            .where("n > 1")
            .drop("n")
        )
        with_originals = lookup_join(
            hashed_pages, originals, ["digest"], "page_id"
        ).drop("digest")
        index_lines = materialize(map_batches(with_originals, write, "line string"))
        write_index(index_lines, f"{folder}/index", block_lines)


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` of ``urls`` in the index and range-read only the matching records.

    Returns one row per record: ``page_id``, ``url``, ``record_type``, the ``payload_bytes`` and
    ``payload_digest`` of the full payload, and either a response's ``payload`` or a revisit's
    ``refers_to`` and ``refers_to_url``. URLs match by index key, so a lookup also finds equivalent
    forms of its URL. A row without a URL matches the page with the same ``page_id`` and no URL.
    """
    locations = find_captures(urls.select(*_page_key_columns(urls)), f"{folder}/index")
    partitioned = repartition_by_keys(
        locations, ["filename", floor(col("offset") / _READ_RANGE_BYTES)]
    )
    sorted_locations = partitioned.sortWithinPartitions("filename", "offset")
    read = partial(_read_records, SharedFolder.at(urls.sparkSession, folder))
    return map_batches(sorted_locations, read, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(urls: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each requested capture, resolving revisits."""
    records = materialize(read_captures(urls, folder))
    is_response = col("record_type") == "response"
    revisits = records.where(~is_response).drop("payload")
    originals = (
        read_captures(revisits.select(col("refers_to_url").alias("url")), folder)
        .where(is_response)
        .select("payload_digest", col("page_id").alias("refers_to"), "payload")
        .dropDuplicates(["payload_digest", "refers_to"])
    )
    resolved = lookup_join(
        revisits, originals, ["payload_digest", "refers_to"], "page_id"
    )
    pages = records.where(is_response).unionByName(resolved)
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _page_key_columns(pages: DataFrame) -> list:
    page_id = col("page_id") if "page_id" in pages.columns else lit(None)
    return [
        page_id.cast("long").alias("page_id"),
        make_valid_utf8(text_or_empty("url")).alias("url"),
    ]


def _page_from_row(row: dict) -> Page:
    return Page(row["page_id"], target_uri(row["page_id"], row["url"]))


def _write_archives(
    folder: SharedFolder, moment: datetime, file_bytes: int, batches: Batches
) -> Batches:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    rows = to_rows(chunk_batches(batches, "payload"))

    def write_and_index_records() -> Iterator[dict]:
        for part_number, row in zip(count(), rows):
            name = f"{part_name(part_number)}.warc.gz"
            with folder.create(f"archives/{name}") as archive:
                offset = archive.write(warc_records.build_warcinfo_record(name, date))
                while row:
                    page, ref = _page_from_row(row), row["original"]
                    original = (
                        _page_from_row(ref)
                        if ref and ref["page_id"] != page.page_id
                        else None
                    )
                    record = warc_records.build_capture_record(
                        page, date, row["payload"], original
                    )
                    yield {
                        "line": format_index_line(
                            page.uri, timestamp, name, offset, len(record)
                        )
                    }
                    offset += archive.write(record)
                    row = next(rows, None) if offset < file_bytes else None

    return from_rows(write_and_index_records(), pa.schema({"line": pa.string()}))


def _read_records(folder: SharedFolder, batches: Batches) -> Batches:
    def iter_records() -> Iterator[dict]:
        for name, locations in groupby(to_rows(batches), itemgetter("filename")):
            with folder.open(f"archives/{name}") as archive:
                for location in locations:
                    gzip_member = archive.read_at(
                        location["length"], location["offset"]
                    )
                    yield warc_records.parse_capture(gzip_member)

    return from_rows(
        iter_records(),
        _RECORD_SCHEMA,
        weigh=lambda record: len(record["payload"] or b""),
    )
