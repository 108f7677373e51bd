"""Tests for writing and reading WARC archives. The pages and the bundle corruption are synthetic."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from chaindesk.llm import jobs, statements, warc
from chaindesk.llm.seekable import SeekableReader, SeekableWriter
from chaindesk.sources.folders import Folder
from tests.llm.support import (
    VERY_LONG_TEXT,
    column,
    collect_sorted,
    random_text,
    run_sql,
    read_rows,
    make_table_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparison import assert_same_rows

SMALL_FILES = warc.ArchiveConfig(frame_bytes=4000, bundle_bytes=8000)
PAGES = [
    {
        "url": f"https://example.org/{page_id}",
        "html": random_text(Random(page_id % 90), 100),
    }
    for page_id in range(120)
]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "an archive"))


@pytest.fixture
def archive(spark, folder):
    pages_df = make_table_df(spark, "pages", PAGES).coalesce(2)
    warc.write_archive(
        pages_df, folder, datetime(2025, 3, 3, 10, tzinfo=UTC), SMALL_FILES
    )
    return folder


def test_job_matches_reference_sql(spark, recorded_dir, tmp_path):
    payloads = column(read_rows(recorded_dir, "pages"), "html")
    payloads += [
        *payloads[:3],
        *payloads[:1] * 300,
        *["é" * 50, "x" * 99, "", None] * 2,
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[{"html": html} for html in Random(0).sample(payloads, len(payloads))],
    )
    assert_same_rows(
        jobs.warc_round_trip(spark, data_dir),
        run_sql(statements.ARCHIVED_PAGES, data_dir),
    )


def test_round_trip_handles_edge_case_rows(spark, folder):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀"
    pages = [
        {"page_id": -1},
        {"page_id": 0, "url": "", "html": ""},
        *[
            {
                "page_id": 1,
                "url": "http://example.org/é x\r\nWARC-Type: revisit",
                "html": warc_like_html,
            }
        ]
        * 2,
        *[
            {"page_id": 2, "html": VERY_LONG_TEXT},
            {"page_id": 3, "html": VERY_LONG_TEXT},
        ]
        * 2,
        {"page_id": None, "html": "no id"},
    ]
    warc.write_archive(
        with_conflicting_columns(make_table_df(spark, "pages", pages)), folder
    )
    rows = collect_sorted(
        warc.resolve_revisits(warc.read_records(folder), "payload"), "page_id"
    )
    assert column(rows, "page_id") == [-1, 0, 1, 1, 2, 2, 3, 3]
    assert [row["payload"].decode() for row in rows] == [
        "",
        "",
        warc_like_html,
        warc_like_html,
        *[VERY_LONG_TEXT] * 4,
    ]
    assert column(rows, "refers_to") == [None] * 6 + [2, 2]
    assert column(rows[:3], "url") == [
        *["about:blank"] * 2,
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    ]


def test_bundles_decompress_to_valid_warc_with_standard_zstd_reader(archive):
    bundles = list(Path(archive.path, "bundles").iterdir())
    headers = []
    assert len(bundles) > 2
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers.append(
                dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
            )
            assert stream.read(int(headers[-1]["Content-Length"])).startswith(
                b"HTTP/1.1 200 OK\r\n"
            )
            assert stream.read(4) == b"\r\n\r\n"
    headers.sort(key=lambda header: int(header["Page-ID"]))
    assert column(headers, "WARC-Type") == ["response"] * 90 + ["revisit"] * 30
    assert column(headers[90:], "WARC-Refers-To") == column(
        headers[:30], "WARC-Record-ID"
    )
    assert set(column(headers, "WARC-Date")) == {"2025-03-03T10:00:00Z"}


def test_record_lookup_reads_only_its_own_frame(archive):
    index_df = warc.read_index(archive)
    entry = index_df.filter("frame = 1 AND offset > 0 AND page_id < 90").first()
    with Path(archive.path, "bundles", entry.bundle).open("r+b") as file:
        file.seek(40)
        file.write(b"damage")
    (record,) = warc.read_records(
        archive, index_df.filter(index_df.record_id == entry.record_id)
    ).collect()
    assert record.payload.decode() == PAGES[entry.page_id]["html"]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_records(archive).collect()


def test_existing_archive_is_not_overwritten(spark, archive):
    paths_before = sorted(Path(archive.path).rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archive(make_table_df(spark, "pages", PAGES[:1]), archive)
    assert sorted(Path(archive.path).rglob("*")) == paths_before


def test_bundle_writes_are_idempotent_on_task_retry(tmp_path):
    def run_task():
        pages = (
            (page_id, None, page["html"].encode(), "00", None)
            for page_id, page in enumerate(PAGES)
        )
        return list(
            warc._write_bundles(
                pages, tmp_path.as_uri(), "2025-03-03T10:00:00Z", SMALL_FILES
            )
        )

    index_rows = run_task()
    assert run_task() == index_rows
    assert {file.name for file in tmp_path.iterdir()} == {row[2] for row in index_rows}


def test_seek_table_follows_zstd_seekable_format():
    file = io.BytesIO()
    contents = [b"first" * 100, b"", b"third"]
    writer = SeekableWriter(file, level=3)
    assert [writer.write_frame(content) for content in contents] == [0, 1, 2]
    frames_end = file.tell()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(file.getvalue()))
    writer.finish()

    magic, size, *entries, count, flags, footer_magic = struct.unpack(
        "<II6IIBI", file.getvalue()[frames_end:]
    )
    assert (magic, size, count, flags, footer_magic) == (
        0x184D2A5E,
        3 * 8 + 9,
        3,
        0,
        0x8F92EAB1,
    )
    assert (sum(entries[::2]), entries[1::2]) == (frames_end, [500, 0, 5])
    assert [
        SeekableReader(file).read_frame(frame_index) for frame_index in (2, 1, 0)
    ] == contents[::-1]
