"""Read and write indexed WARC 1.1 archives.

Each task writes one `.warc.gz` file with a gzip member per record, and emits each record's offset,
length, URL and digest. Spark commits those rows as the Parquet index. Each task attempt uses a unique
file name, so files from failed attempts are never indexed or read. Readers filter the index, and the
selected records are fetched in offset order, with nearby byte ranges coalesced into one read.

The folder must be accessible to PyArrow on every executor: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.operators.joins import (
    broadcast_if_small,
    num_salt_buckets,
    with_group_totals,
)
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.files import Files, open_task_filesystem

MIN_REVISIT_BYTES = 1000

_ID, _TEXT = pa.int64(), pa.string()
_RECORD_FIELDS = {
    "page_id": _ID,
    "url": _TEXT,
    "record_type": _TEXT,
    "refers_to": _ID,
    "digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    {**_RECORD_FIELDS, "file": _TEXT, "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {**_RECORD_FIELDS, "content_length": pa.int64(), "payload": pa.binary()}
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_TASK_SPAN_BYTES = 16 * 2**20


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _format_record(page: dict, digest: str, date: str) -> bytes:
    """Serialize a WARC record. A revisit keeps the HTTP headers, including Content-Length, but omits the payload."""
    payload = page["payload"]
    is_revisit = page["record_type"] == "revisit"
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, root = open_task_filesystem(folder)
    filesystem.create_dir(f"{root}/records")
    name = f"records/{uuid.uuid4().hex}.warc.gz"
    offset = 0
    with filesystem.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=2**20
    ) as archive:
        for batch in chain([first_batch], batches):
            entries = []
            for page in _iter_rows([batch]):
                digest = hashlib.sha1(page["payload"]).hexdigest()
                length = archive.write(
                    zlib.compress(_format_record(page, digest, date), 1, _GZIP_WBITS)
                )
                del page["payload"]
                entries.append(
                    {
                        **page,
                        "digest": digest,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `folder` and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    the response record and the others are revisit records that refer to it. Null html becomes an empty
    payload, and a missing url is recorded as `about:blank`. A page with a null id is always a response,
    and duplicate rows are all written. Other columns are ignored; empty input produces an empty index
    and no archive. A folder that tasks cannot write to is rejected before any work starts.
    """
    task_folder = Files(pages.sparkSession, folder).for_tasks(folder)
    payloads = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
    )
    keyed = payloads.selectExpr("*", "xxhash64(payload) AS variant")
    # SHA-1 collisions can be crafted, so compare payloads by SHA-256.
    candidates = keyed.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    content_hashes = checkpoint_reliably(
        candidates.selectExpr(
            "page_id", "variant", "unhex(sha2(payload, 256)) AS content"
        )
    )
    agg_exprs = ["max(page_id) AS refers_to", "min(page_id) AS first_id"]
    duplicates = with_group_totals(
        content_hashes, ["content"], "page_id", agg_exprs, having="first_id < refers_to"
    )
    revisits = (
        duplicates.where("page_id < refers_to")
        .select("page_id", "variant", "refers_to")
        .distinct()
    )
    records = keyed.join(
        broadcast_if_small(revisits), ["page_id", "variant"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "IF(refers_to IS NULL, 'response', 'revisit') AS record_type",
        "refers_to",
        "payload",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    index = records.mapInArrow(
        partial(_write_file, folder=task_folder, date=date),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: `page_id`, `url`, `record_type`, `refers_to`, `digest`, `file`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges into reads of at most `max_read` bytes. A larger range is read alone."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(gzip_member: memoryview) -> dict:
    fields, body = _split_headers(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "content_length": int(http_headers["Content-Length"]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_task_filesystem(folder)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with filesystem.open_input_file(f"{root}/{name}") as archive:
            for ranges in coalesce_ranges(
                map(itemgetter("offset", "length"), entries), max_gap, max_read
            ):
                start = ranges[0][0]
                data = memoryview(archive.read_at(sum(ranges[-1]) - start, start))
                records = [
                    _parse_record(data[offset - start :][:length])
                    for offset, length in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(
    index_entries: DataFrame,
    folder: str,
    max_gap: int = 64 * 2**10,
    max_read: int = 2 * 2**20,
) -> DataFrame:
    """Read the records for `index_entries`, fetching at most their byte ranges and the gaps between them.

    All columns are parsed from the records themselves: `page_id`, `url` (percent-encoded where the header
    requires it), `record_type`, `refers_to`, the full payload's `digest` and `content_length`, and the
    `payload`, which is null for a revisit. A corrupt record fails its gzip checksum and raises an error.
    """
    ranges = index_entries.selectExpr(
        "file", "offset", "length", f"offset DIV {_TASK_SPAN_BYTES} AS span"
    )
    task_folder = Files(index_entries.sparkSession, folder).for_tasks(folder)
    read_partition = partial(
        _read_ranges, folder=task_folder, max_gap=max_gap, max_read=max_read
    )
    # Use a fixed partition count: index rows are tiny relative to their records, so AQE would coalesce to one task.
    partitioned = ranges.repartition(num_salt_buckets(ranges), "file", "span")
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
