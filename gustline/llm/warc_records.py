"""Encode and decode single WARC 1.1 records, either uncompressed or as separate gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 13
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A decoded record: header fields (lowercase names), optional block, exclusive end offset."""

    fields: dict[str, str]
    block: bytes | None
    end: int


def encode(fields: Mapping[str, str], block: bytes, gzip_level: int | None) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def decode_at(
    file: BinaryIO, offset: int, is_gzip: bool, with_block: bool
) -> Record | None:
    """Decode the record at `offset`, or return None if no complete, valid record starts there."""
    file.seek(offset)
    return (_decode_gzip_member if is_gzip else _decode_plain)(file, offset, with_block)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP or WARC message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _decode_plain(file: BinaryIO, offset: int, with_block: bool) -> Record | None:
    buffer = file.read(_READ_BYTES)
    if _VERSION_LINE_PATTERN.match(buffer) and _BLANK_LINE not in buffer:
        buffer += file.read(_MAX_HEADER_BYTES)
    if not (header := _parse_header(buffer)):
        return None
    fields, start, end = header
    if offset + end > file.seek(0, 2):
        return None
    file.seek(offset + end)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    file.seek(offset + start)
    block = file.read(end - start) if with_block else None
    return Record(fields, block, offset + end + len(_BLANK_LINE))


def _decode_gzip_member(file: BinaryIO, offset: int, with_block: bool) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer, decompressed_size = bytearray(), 0
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            return None
        offset += len(compressed)
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if with_block or decompressed_size <= _MAX_HEADER_BYTES:
            buffer += decompressed
        decompressed_size += len(decompressed)
        if not PLAIN_MAGIC.startswith(buffer[: len(PLAIN_MAGIC)]):
            return None
    if not (header := _parse_header(buffer)):
        return None
    fields, start, end = header
    if decompressed_size != end + len(_BLANK_LINE):
        return None
    block = bytes(buffer[start:end]) if with_block else None
    return Record(fields, block, offset - len(decompressor.unused_data))


def _parse_header(buffer: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse a leading WARC header into (fields, block start, block end), or None if invalid."""
    header_size = buffer.find(_BLANK_LINE)
    if header_size < 0 or not _VERSION_LINE_PATTERN.match(buffer):
        return None
    fields, _ = split_message(buffer[:header_size])
    if not _CONTENT_LENGTH_PATTERN.fullmatch(
        length := fields.get("content-length", "")
    ):
        return None
    start = header_size + len(_BLANK_LINE)
    return fields, start, start + int(length)
