"""Locate ZIP archive members from the central directory using only range reads.

Record layouts follow the ZIP specification (APPNOTE), including the ZIP64 extensions.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record. Fields not needed to locate members are skipped.
_EOCD = b"PK\x05\x06", "<4xH4xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<16xI12xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature incompatible with range reads."""


class Member(NamedTuple):
    """An archive member whose data spans ``stored_size`` bytes starting at ``position``."""

    name: str
    method: int
    position: int
    stored_size: int
    size: int
    crc32: int


def read_directory(source: pa.NativeFile) -> Iterator[Member]:
    """Yield every member listed in the central directory."""
    num_entries, offset = _find_directory(source)
    for _ in range(num_entries):
        fields, offset = _read_record(source, offset, _CENTRAL_HEADER)
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        if flags & _ENCRYPTED:
            raise ArchiveError("encrypted members cannot be read")
        name_and_extra = source.read_at(name_size + extra_size, offset)
        offset += len(name_and_extra) + comment_size
        name = name_and_extra[:name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        size, stored_size, header_offset = _resolve_zip64_values(
            name_and_extra[name_size:], size, stored_size, header_offset
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        local_sizes, header_end = _read_record(source, header_offset, _LOCAL_HEADER)
        yield Member(
            name, method, header_end + sum(local_sizes), stored_size, size, crc32
        )


def member_lines(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a gzip file."""
    chunks = _verify_checksum(_read_member_chunks(source, member), member)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_member_chunks(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    stream = source.get_stream(member.position, member.stored_size)
    chunks = iter(lambda: stream.read(_CHUNK_BYTES), b"")
    return (
        _decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else chunks
    )


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _verify_checksum(chunks: Iterator[bytes], member: Member) -> Iterator[bytes]:
    checksum = 0
    for chunk in chunks:
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.crc32:
        raise ArchiveError(f"{member.name} does not match its checksum")


def _find_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's entry count and start offset."""
    eocd_offset = _find_eocd(source)
    (disk_number, num_entries, _, offset, _), _ = _read_record(
        source, eocd_offset, _EOCD
    )
    locator_offset = eocd_offset - struct.calcsize(_ZIP64_LOCATOR[1])
    if locator_offset >= 0 and source.read_at(4, locator_offset) == _ZIP64_LOCATOR[0]:
        (eocd64_offset,), _ = _read_record(source, locator_offset, _ZIP64_LOCATOR)
        (disk_number, num_entries, _, offset), _ = _read_record(
            source, eocd64_offset, _ZIP64_EOCD
        )
    if disk_number:
        raise ArchiveError("archives that span several files cannot be read")
    return num_entries, offset


def _find_eocd(source: pa.NativeFile) -> int:
    """Return the offset of the end of central directory record whose comment ends at EOF."""
    signature = _EOCD[0]
    size = struct.calcsize(_EOCD[1])
    tail_offset = max(0, source.size() - size - _MAX_COMMENT_BYTES)
    tail = source.read_at(source.size() - tail_offset, tail_offset)
    pos = len(tail)
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        if pos + size + int.from_bytes(
            tail[pos + size - 2 : pos + size], "little"
        ) == len(tail):
            return tail_offset + pos
    raise ArchiveError("no ZIP directory found")


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
        extra = extra[4 + size :]
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise ArchiveError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _read_record(
    source: pa.NativeFile, offset: int, record_spec: tuple[bytes, str]
) -> tuple[tuple, int]:
    """Unpack the record at ``offset`` and return its fields and end offset."""
    signature, layout = record_spec
    end = offset + struct.calcsize(layout)
    content = source.read_at(end - offset, offset) if end <= source.size() else b""
    if not content.startswith(signature):
        raise ArchiveError(f"no record {signature!r} at byte {offset}")
    return struct.unpack(layout, content), end
