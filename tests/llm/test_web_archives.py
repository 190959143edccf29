"""Test that pages round-trip through WACZ packages and the ZIP reader matches ``zipfile``."""

import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tastemesh.llm.warc_records import parse_record
from tastemesh.llm.web_archives import (
    read_package_manifest,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tastemesh.llm.zip_directory import ArchiveError, member_lines, read_directory
from tastemesh.sources.schemas import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_rows

PLAIN_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Target-URI: http://example.org/\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def _make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def _build_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, (data, compression) in members.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def _make_third_party_package(spark, path: Path, compression: int):
    entry = {
        "url": "u",
        "filename": "b.warc",
        "offset": "3",
        "length": str(len(PLAIN_RECORD)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"k 1 {json.dumps(entry)}".encode()
    )
    members = {
        "archive/a.warc": (b"other", zipfile.ZIP_STORED),
        "archive/b.warc": (b"..." + PLAIN_RECORD, compression),
        "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
    }
    path.write_bytes(_build_zip(members))
    return create_small_df(spark, [(str(path),)], "package string")


@pytest.mark.parametrize("zip64_from", [10, 2**31])
def test_zip_directory_matches_standard_library(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    lines = b"".join(b"line %d\n" % i for i in range(100_000))
    members = {
        "é/a": (lines, 0),
        "packed": (lines, 8),
        "tiny": (b"x", 0),
        "empty": (b"", 0),
    }
    zip_bytes = _build_zip(
        members, comment=b"a comment with PK\x05\x06 in it" + b"." * 30
    )
    assert (b"PK\x06\x06" in zip_bytes) == (zip64_from == 10)

    source = pa.BufferReader(zip_bytes)
    infos = zipfile.ZipFile(io.BytesIO(_build_zip(members))).infolist()
    actual_members = list(read_directory(source))
    assert [(m.name, m.stored_size, m.size, m.crc32) for m in actual_members] == [
        (info.filename, info.compress_size, info.file_size, info.CRC) for info in infos
    ]
    assert all(
        b"\n".join(member_lines(source, m)) == members[m.name][0]
        for m in actual_members
    )
    assert not list(read_directory(pa.BufferReader(_build_zip({}))))


def test_corrupt_input_raises_archive_error():
    # Archives and records are corrupted here on purpose.
    zip_bytes = _build_zip({"a": (b"some text", zipfile.ZIP_STORED)})
    for corrupted in (
        b"",
        zip_bytes[:-1],
        b"XX" + zip_bytes[2:],
        zip_bytes.replace(b"some", b"same"),
    ):
        with pytest.raises(ArchiveError):
            source = pa.BufferReader(corrupted)
            list(member_lines(source, next(read_directory(source))))
    for corrupted in (
        PLAIN_RECORD[1:],
        PLAIN_RECORD[:-6],
        gzip.compress(PLAIN_RECORD)[:-3],
    ):
        with pytest.raises(ArchiveError):
            parse_record(corrupted)


def test_edge_case_pages_round_trip_as_responses_or_revisits(
    spark, output, many_partitions
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *["é" * 50] * 40,
        *["e" * 99] * 2,
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "https://é.example.org/{q}",
    ]
    rows = [(100 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    rows += [rows[20], rows[50]]
    write_packages(
        _make_pages_df(spark, [*rows, (None, "u", "é" * 50)]), output, package_records=5
    )
    packages = list(Path(output, "packages").iterdir())
    assert len(packages) > 10 and all(
        zipfile.ZipFile(package).testzip() is None for package in packages
    )

    records_df = read_records(read_index(read_package_manifest(spark, output)))
    expected_records, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == "é" * 50 and page_id != 50
        type_and_ref = ("revisit", 50) if is_revisit else ("response", None)
        expected_records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
        expected_payloads.append((page_id, None if is_revisit else payload))
    assert collect_sorted_rows(records_df, "page_id", "payload") == sorted(
        expected_payloads
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted_rows(resolve_revisits(records_df), *columns) == sorted(
        expected_records
    )


def test_reads_third_party_packages(spark, tmp_path):
    index_df = read_index(
        _make_third_party_package(spark, tmp_path / "a.wacz", zipfile.ZIP_STORED)
    )
    actual = collect_sorted_rows(
        read_records(index_df), "record_type", "url", "page_id", "payload"
    )
    assert actual == [("resource", "http://example.org/", None, b"hello")]


def test_read_fails_when_member_does_not_support_range_reads(spark, tmp_path):
    index_df = read_index(
        _make_third_party_package(spark, tmp_path / "a.wacz", zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(PySparkException, match="no stored member"):
        index_df.collect()


def test_empty_input_returns_no_records(spark, output):
    write_packages(_make_pages_df(spark, []), output)
    assert resolve_revisits(
        read_records(read_index(read_package_manifest(spark, output)))
    ).isEmpty()
