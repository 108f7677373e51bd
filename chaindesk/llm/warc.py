"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/*.warc.zst`` hold the records, a few dozen per frame. The Parquet table ``index``
maps each record id to its bundle, frame and offset within that frame, so reading a record takes one seek and one frame
read. The index is committed last and references only bundles from successful tasks, so a lost executor cannot cause
missing or duplicate records. Tasks access the directory through PyArrow file systems.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.llm.seekable import SeekableReader, SeekableWriter
from chaindesk.llm.tables import utf8
from chaindesk.llm.tasks import (
    repartition_for_compute,
    map_rows,
    batch_by_size,
    row_bytes,
)
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.sources.folders import Folder
from chaindesk.sources.scratch import materialize

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORDS_SCHEMA = "record_id string, record_type string, page_id bigint, url string, refers_to_record string, payload binary"

# Standard WARC profile for a revisit whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"
_NO_URL = "about:blank"
_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class ArchiveConfig:
    """Deduplication, file layout and compression settings for an archive.

    Attributes:
        min_revisit_bytes: minimum payload size to deduplicate. Referencing a smaller payload would save no space.
        frame_bytes: uncompressed size at which a frame is closed. Larger frames compress better but slow random access.
        bundle_bytes: compressed size at which a bundle is closed.
        level: the Zstandard compression level.
    """

    min_revisit_bytes: int = 100
    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    bundling: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already contain an archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisits. A null ``html`` is written as an empty payload. A null or empty ``url`` becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Duplicate rows are written again with the same
    record id. Rows with a null id are dropped.
    """
    url = F.nullif(utf8("url"), F.lit(b""))
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"), url.alias("url"), utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    dedup_candidates = payloads.filter(
        F.length("payload") >= bundling.min_revisit_bytes
    )
    joined = payloads.join(
        _find_revisits(dedup_candidates), ["page_id", "digest"], "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    (folder / "bundles").create()
    write_partition = partial(
        _write_bundles, uri=_bundles_uri(folder), date=date, bundling=bundling
    )
    index = map_rows(
        joined.select("page_id", "url", "payload", "digest", "original"),
        write_partition,
        _INDEX_SCHEMA,
    )
    index.write.parquet((folder / "index").path, mode="errorifexists")


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return pages that duplicate the payload of a page with a smaller id, and the smallest such id as ``original``."""
    digests = materialize(payloads.select("page_id", "digest").distinct())
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = prepare_for_skew_join(
        originals.filter("copies > 1").drop("copies")
    )
    return materialize(
        digests.join(duplicate_digests, "digest").filter("page_id != original")
    )


def _bundles_uri(folder: Folder) -> str:
    file_system, path = (folder / "bundles").resolve()
    return file_system.makeQualified(path).toUri().toASCIIString()


def record_id(page_id: int, digest: str) -> str:
    """Derive a deterministic record id from the page id and digest, so a revisit can reference its response."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _build_record(
    page_id: int,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> tuple:
    """Return the record id, page id and serialized WARC record for a page."""
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers + payload if original_id is None else http_headers
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _NO_URL, safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original_id, digest),
        }
    return (
        fields["WARC-Record-ID"],
        page_id,
        b"".join([_encode_headers("WARC/1.1", fields), block, _BLANK_LINE]),
    )


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        _LINE_END.join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _write_bundles(
    pages: Iterator[tuple], uri: str, date: str, bundling: ArchiveConfig
) -> Iterator[tuple]:
    """Write a partition's records to bundles and yield their index rows.

    Bundle names are derived from the records they contain, so a retried task overwrites its own earlier output.
    """
    file_system, root = FileSystem.from_uri(uri)
    frames = batch_by_size(
        (_build_record(*page, date) for page in pages), row_bytes, bundling.frame_bytes
    )
    for first_frame in frames:
        temp_path, index_entries, hasher = (
            f"{root}/.{uuid.uuid4().hex}.open",
            [],
            hashlib.sha256(date.encode()),
        )
        with file_system.open_output_stream(temp_path, compression=None) as file:
            writer = SeekableWriter(file, bundling.level)
            for records in chain([first_frame], frames):
                frame, offset = (
                    writer.write_frame(b"".join(record for _, _, record in records)),
                    0,
                )
                for warc_id, page_id, record in records:
                    index_entries.append((warc_id, page_id, frame, offset, len(record)))
                    hasher.update(repr(index_entries[-1]).encode())
                    offset += len(record)
                if file.tell() >= bundling.bundle_bytes:
                    break
            writer.finish()
        bundle = f"{hasher.hexdigest()[:32]}.warc.zst"
        file_system.move(temp_path, f"{root}/{bundle}")
        yield from (
            (warc_id, page_id, bundle, *location)
            for warc_id, page_id, *location in index_entries
        )


def read_index(folder: Folder) -> DataFrame:
    """Read the archive index: ``record_id``, ``page_id``, ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
    return folder.spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").path)


def read_records(folder: Folder, index_subset: DataFrame | None = None) -> DataFrame:
    """Read all records in the archive, or only those in ``index_subset``, skipping all other frames.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record`` and ``payload``, which is
    null for a revisit. The read fails if a record does not match its index entry or its digest.
    """
    index = read_index(folder) if index_subset is None else index_subset
    partitioned_index = repartition_for_compute(
        index, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    sorted_index = partitioned_index.sortWithinPartitions("bundle", "frame", "offset")
    read_partition = partial(_read_indexed_records, uri=_bundles_uri(folder))
    return map_rows(
        sorted_index.select("bundle", "frame", "offset", "length", "record_id"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _read_indexed_records(places: Iterator[tuple], uri: str) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(uri)
    for bundle, bundle_entries in groupby(places, itemgetter(0)):
        with file_system.open_input_file(f"{root}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                content = reader.read_frame(frame)
                for _, _, offset, length, warc_id in frame_entries:
                    yield _parse_record(content[offset : offset + length], warc_id)


def _parse_record(record: bytes, warc_id: str) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(
        line.partition(": ")[::2]
        for line in header.decode(errors="replace").split(_LINE_END)
    )
    if fields.get("WARC-Record-ID") != warc_id:
        raise ValueError(f"record {warc_id} is not where the index says")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if (
            fields["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(payload).hexdigest()}"
        ):
            raise ValueError(
                f"the payload of record {warc_id} does not match its digest"
            )
    page = int(fields["Page-ID"]), fields["WARC-Target-URI"]
    return warc_id, fields["WARC-Type"], *page, fields.get("WARC-Refers-To"), payload


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, adding that response's page id as ``refers_to``.

    Pass either ``payload`` or columns derived from it that are cheaper to shuffle.
    """
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *columns
    )
    targets = prepare_for_skew_join(targets.dropDuplicates(["refers_to_record"]))
    revisits = (
        records.filter(is_revisit)
        .drop(*columns)
        .join(targets, "refers_to_record", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
