"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.capture_index import IndexShard, url_key
from tallyhouse.llm.warc import read_captures, read_pages, write_warc
from tallyhouse.session import temporary_settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    run_reference_query,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *(
        (n, f"http://site{n % 7}.example.org/{n}", f"<p>{n % 90}</p>")
        for n in range(120)
    ),
    *((n, "https://www.hot.example.org/", f"<p>{n}</p>") for n in range(200, 260)),
    (300, None, None),
    (301, "", ""),
    (302, "http://example.org/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (303, "not a url", generate_text(1, 30_000)),
    (0, "http://example.org/twice", "tie"),
    (0, "http://example.org/twice", "tie"),
    (None, None, "tie"),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df.coalesce(2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("warc")
    capture_time = datetime(2025, 1, 2, tzinfo=UTC)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_warc(
            make_pages_df(spark, ROWS),
            str(path),
            capture_time,
            file_bytes=9000,
            block_lines=4,
        )
    return path


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.A.org/B/?y=1&x#top", "org,a)/b?x&y=1"),
        ("http://user@news.a.org:80", "org,a,news)/"),
        ("http://a.org:8080/x", "org,a:8080)/x"),
        ("urn:x-page:7", "urn:x-page:7"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


def test_every_row_round_trips_as_response_or_revisit(spark, folder):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        response_id = max(
            n
            for n, _, other_html in ROWS
            if (other_html or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == response_id
            else ("revisit", response_id, None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert to_multiset(
        read_captures(make_pages_df(spark, ROWS), str(folder)).select(columns)
    ) == to_multiset(expected)


def test_lookups_canonicalize_urls_and_resolve_revisits(spark, folder):
    urls = [
        "HTTPS://site3.example.org/3/#x",
        "http://hot.example.org",
        "http://a.b",
        "http://z.zz",
    ]
    pages_df = read_pages(
        spark.createDataFrame([(url,) for url in urls], "url string"), str(folder)
    )
    assert to_multiset(pages_df.drop("url")) == to_multiset(
        (n, f"<p>{n}</p>") for n in [3, *range(200, 260)]
    )


def test_archives_contain_well_formed_warc_records(folder):
    record_ids = set()
    referenced_ids = set()
    files = list(folder.glob("archives/*.warc.gz"))
    for remaining in map(gzip.decompress, map(Path.read_bytes, files)):
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Date"] == "2025-01-02T00:00:00Z"
            if fields["WARC-Type"] == "revisit":
                referenced_ids.add(fields["WARC-Refers-To"])
            else:
                record_ids.add(fields["WARC-Record-ID"])
            remaining = remaining[length + 4 :]
    assert len(files) > 4 and len(referenced_ids) == 32 and referenced_ids < record_ids


def test_index_is_sorted_and_lookup_reads_at_most_two_blocks(folder):
    shards = sorted(folder.glob("index/*.cdxj.gz"))
    lines = [
        gzip.decompress(shard.read_bytes()).decode().splitlines() for shard in shards
    ]
    assert len(shards) == 8 and sum(lines, []) == sorted(sum(lines, []))

    class CountingFile:
        reads = 0

        def read_at(self, length: int, offset: int) -> bytes:
            self.reads += 1
            return shards[-2].read_bytes()[offset : offset + length]

    block_index = Path(str(shards[-2]).replace(".cdxj.gz", ".idx")).read_bytes()
    assert block_index.count(b"\n") > 4
    for line in lines[-2]:
        file = CountingFile()
        [capture] = IndexShard(block_index, file).captures(line.split()[0])
        assert capture["url"] in line and file.reads <= 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, f"http://a.org/{n}", "x" * (n // 2)) for n in range(4)]
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=1)
    captures_df = read_captures(pages_df, str(tmp_path)).select("page_id", "refers_to")
    assert dict(captures_df.collect()) == {0: None, 1: None, 2: 3, 3: None}


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert read_captures(make_pages_df(spark, ROWS[:1]), str(tmp_path)).collect() == []


def test_archived_pages_match_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        queries.archived_pages(spark, data_dir),
        run_reference_query(data_dir, "archived_pages"),
    )
