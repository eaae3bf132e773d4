"""A two-level index that maps URLs to the locations of their captures in web archives.

Captures are sorted by a SURT-style URL key (host reversed), which keeps a site's pages together.
Their CDXJ lines are compressed in blocks, and a sparse index stores the first key and byte range
of each block. A lookup is a binary search of the sparse index, one range read, and a binary
search of that block.

The index is written in parallel as range-partitioned shards, one per shuffle partition, each with
its own sparse index. The Parquet table ``shards`` holds their key ranges and is written last.
"""

import gzip
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Batches, from_rows, map_batches, to_rows
from tallyhouse.llm.storage import SharedFolder, part_name
from tallyhouse.llm.warc_records import target_uri
from tallyhouse.operators.joins import repartition_by_keys

_SHARD_SCHEMA = "shard string, first_key string, last_key string"
_LOCATION_SCHEMA = pa.schema(
    {"filename": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_REQUEST_SCHEMA = pa.schema({"shard": pa.string(), "key": pa.string()})

_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>\[[^]/]*]|[^:/?#]*)"
    r"(?::(?P<port>[^/?#]*))?(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(uri: str) -> str:
    """Return a URI's index key, e.g. ``org,a)/b?x&y`` for ``https://www.A.org/B/?y&x#top``."""
    url_match = _URL_PATTERN.match(uri.lower())
    if not url_match:
        return uri.lower()
    scheme, host, port, path, query = url_match.groups()
    host_key = ",".join(reversed(host.strip(".").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"


def format_index_line(
    uri: str, timestamp: str, filename: str, offset: int, length: int
) -> str:
    """Format one capture as a CDXJ line."""
    fields = {"url": uri, "filename": filename, "offset": offset, "length": length}
    return f"{url_key(uri)} {timestamp} {json.dumps(fields)}"


def write_index(lines_df: DataFrame, folder: str, block_lines: int) -> None:
    """Write the index, range-partitioned by the full ``line`` so a hot URL can span shards."""
    write_shard = partial(
        _write_shard, SharedFolder.unused(lines_df.sparkSession, folder), block_lines
    )
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    map_batches(sorted_df, write_shard, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")


def find_captures(urls_df: DataFrame, folder: str) -> DataFrame:
    """Return ``filename``, ``offset`` and ``length`` for all captures matching a ``url``'s key.

    ``urls_df`` must also have ``page_id``, which is used to look up pages without a URL.
    """
    spark = urls_df.sparkSession
    manifest = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .toArrow()
        .sort_by("shard")
    )
    route = partial(
        _route_to_shards, spark.sparkContext.broadcast(manifest.to_pydict())
    )
    requests_df = map_batches(urls_df, route, "shard string, key string")
    sorted_df = repartition_by_keys(
        requests_df.distinct(), ["shard"]
    ).sortWithinPartitions("shard", "key")
    search = partial(_search_shards, SharedFolder.at(spark, folder))
    return map_batches(sorted_df, search, "filename string, offset long, length long")


def _extract_key(line: str) -> str:
    return line[: line.index(" ")]


def _write_shard(folder: SharedFolder, block_lines: int, batches: Batches) -> Batches:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if not (block := list(islice(lines, block_lines))):
        return
    shard = part_name()
    first_key = _extract_key(block[0])
    offset = 0
    with folder.create(f"{shard}.idx") as index_file, folder.create(
        f"{shard}.cdxj.gz"
    ) as data_file:
        while block:
            length = data_file.write(
                gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
            )
            index_file.write(f"{_extract_key(block[0])} {offset} {length}\n".encode())
            offset, last_key = offset + length, _extract_key(block[-1])
            block = list(islice(lines, block_lines))
    yield pa.record_batch(
        {"shard": [shard], "first_key": [first_key], "last_key": [last_key]}
    )


def _route_to_shards(shards: Broadcast, batches: Batches) -> Batches:
    shard_names, first_keys, last_keys = (
        shards.value[name] for name in ("shard", "first_key", "last_key")
    )
    keys = (url_key(target_uri(row["page_id"], row["url"])) for row in to_rows(batches))
    requests = (
        {"shard": shard, "key": key}
        for key in keys
        for shard in shard_names[
            bisect_left(last_keys, key) : bisect_right(first_keys, key)
        ]
    )
    return from_rows(requests, _REQUEST_SCHEMA)


def _search_shards(folder: SharedFolder, batches: Batches) -> Batches:
    for name, requests in groupby(to_rows(batches), itemgetter("shard")):
        with folder.open(f"{name}.idx") as index_file, folder.open(
            f"{name}.cdxj.gz"
        ) as data_file:
            shard = IndexShard(index_file.read(), data_file)
            captures = chain.from_iterable(
                shard.captures(request["key"]) for request in requests
            )
            yield from from_rows(captures, _LOCATION_SCHEMA)


class IndexShard:
    """Reader for one shard. Looking up keys in ascending order reads each block at most once."""

    def __init__(self, sparse_index: bytes, data_file: pa.NativeFile):
        self._directory = sparse_index.decode().splitlines()
        self._blocks = data_file
        self._lines = lru_cache(maxsize=2)(self._read_block)

    def captures(self, key: str) -> Iterator[dict]:
        # Matching lines may begin one block before the first block that starts with this key.
        first_block = max(0, bisect_left(self._directory, key, key=_extract_key) - 1)
        for block_idx in range(
            first_block, bisect_right(self._directory, key, key=_extract_key)
        ):
            lines = self._lines(block_idx)
            # A space sorts before every character of a key, so line order matches key order.
            for line in lines[
                bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")
            ]:
                yield json.loads(line.split(" ", 2)[2])

    def _read_block(self, block_idx: int) -> list[str]:
        _, offset, length = self._directory[block_idx].split(" ")
        return (
            gzip.decompress(self._blocks.read_at(int(length), int(offset)))
            .decode()
            .splitlines()
        )
