"""Locate the members of a ZIP file with a few small range reads, without reading their content.

Record layouts follow the ZIP application note (APPNOTE), sections 4.3 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_WBITS = zlib.MAX_WBITS | 16

# Record signatures and layouts; unused fields are skipped as padding.
_END = b"PK\x05\x06"
_END_FIELDS = struct.Struct("<4s6xHIIH")
_LOCATOR64 = b"PK\x06\x07"
_LOCATOR64_FIELDS = struct.Struct("<4s4xQ4x")
_END64 = b"PK\x06\x06"
_END64_FIELDS = struct.Struct("<4s28xQQQ")
_ENTRY = b"PK\x01\x02"
_ENTRY_FIELDS = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL = b"PK\x03\x04"
_LOCAL_FIELDS = struct.Struct("<4s22xHH")
_ZIP64_EXTRA, _OVERFLOW = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 1 << 18


class BadArchiveError(ValueError):
    """The file is corrupt or uses a feature that prevents byte-range reads."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def start(self, file: pa.NativeFile) -> int:
        """Return the content offset. Reads the local header, whose length is stored nowhere else."""
        header = file.read_at(_LOCAL_FIELDS.size, self.header_offset)
        return (
            self.header_offset
            + _LOCAL_FIELDS.size
            + sum(_unpack_record(header, _LOCAL, _LOCAL_FIELDS))
        )

    def content(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise BadArchiveError(f"{self.name} is compressed by method {self.method}.")
        start = self.start(file)
        end = start + self.stored_bytes
        offsets = range(start, end, _READ_CHUNK_BYTES)
        chunks = (
            file.read_at(min(_READ_CHUNK_BYTES, end - offset), offset)
            for offset in offsets
        )
        return chunks if self.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    entry_count, size, offset = _find_central_directory(file)
    directory = memoryview(file.read_at(size, offset))
    pos = 0
    members = []
    for _ in range(entry_count):
        fields = _unpack_record(directory[pos:], _ENTRY, _ENTRY_FIELDS)
        (
            flags,
            method,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_offset = pos + _ENTRY_FIELDS.size
        extra_offset = name_offset + name_size
        name = str(
            directory[name_offset:extra_offset],
            "utf-8" if flags & _UTF8_NAME else "cp437",
        )
        if flags & _ENCRYPTED:
            raise BadArchiveError(f"{name} is encrypted.")
        extra = directory[extra_offset : extra_offset + extra_size]
        _, stored_size, header_offset = _apply_zip64_extra(
            (file_size, stored_size, header_offset), extra
        )
        members.append(ZipMember(name, method, stored_size, header_offset))
        pos = extra_offset + extra_size + comment_size
    return members


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one stream or several concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise BadArchiveError("A compressed stream ends early.")


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _LOCATOR64_FIELDS.size + _END_FIELDS.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real end record's comment ends at EOF.
    pos = max(len(tail) - _END_FIELDS.size + len(_END), 0)
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        entry_count, size, offset, comment_size = _unpack_record(
            tail[pos:], _END, _END_FIELDS
        )
        if pos + _END_FIELDS.size + comment_size != len(tail):
            continue
        locator = tail[:pos][-_LOCATOR64_FIELDS.size :]
        if not locator.startswith(_LOCATOR64):
            return entry_count, size, offset
        (end64_offset,) = _unpack_record(locator, _LOCATOR64, _LOCATOR64_FIELDS)
        return _unpack_record(
            file.read_at(_END64_FIELDS.size, end64_offset), _END64, _END64_FIELDS
        )
    raise BadArchiveError("The file has no ZIP directory.")


def _apply_zip64_extra(values: tuple[int, ...], extra: memoryview) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    if _OVERFLOW not in values:
        return values
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_OVERFLOW)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _OVERFLOW else value for value in values
            )
        extra = extra[4 + size :]
    raise BadArchiveError("A large member has no ZIP64 field.")


def _unpack_record(
    record: bytes | memoryview, signature: bytes, fields: struct.Struct
) -> tuple:
    if len(record) < fields.size or record[: len(signature)] != signature:
        raise BadArchiveError(f"Expected a ZIP record that starts with {signature!r}.")
    return fields.unpack_from(record)[1:]
