"""Streaming reader for 7z archives, for which Spark has no codec.

Supports the features commonly used to publish text files: stored, LZMA and LZMA2 data, solid blocks and
compressed headers. Every checksum is verified, and memory use is independent of member size.
"""

import lzma
import struct
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from functools import partial
from io import SEEK_END, BytesIO
from typing import BinaryIO

CHUNK_BYTES = 1 << 20

# 7z format constants: magic bytes, signature header layout and size, and compression method IDs.
SIGNATURE = b"7z\xbc\xaf\x27\x1c"
OPENING, OPENING_BYTES = "<6s2xIQQI", 32
STORED, LZMA, LZMA2 = b"\x00", b"\x03\x01\x01", b"\x21"


class PropertyId(IntEnum):
    """Property IDs that identify the sections of a 7z header."""

    END = 0
    HEADER = 1
    MAIN_STREAMS = 4
    FILES = 5
    PACK_INFO = 6
    UNPACK_INFO = 7
    SUBSTREAMS = 8
    SIZES = 9
    CHECKSUMS = 10
    BLOCKS = 11
    UNPACKED_SIZES = 12
    MEMBER_COUNTS = 13
    EMPTY_STREAMS = 14
    EMPTY_FILES = 15
    NAMES = 17
    PACKED_HEADER = 23


class UnreadableArchive(Exception):
    """The archive is corrupt or uses an unsupported feature. Storage failures raise other errors."""


def members(archive: BinaryIO) -> Iterator[tuple[str, Iterable[bytes]]]:
    """Yield (path, chunks) for each file in a seekable archive. Consume each file's chunks before advancing."""
    header = _read_header(archive)
    blocks = _read_blocks(header) if header.accept(PropertyId.MAIN_STREAMS) else []
    files = _read_files(header) if header.accept(PropertyId.FILES) else []
    stream_count = sum(has_content for _, has_content in files)
    _require(
        stream_count == sum(len(block.members) for block in blocks),
        "names and contents do not match",
    )
    contents = (content for block in blocks for content in _unpack(archive, block))
    for name, has_content in files:
        yield name.replace("\\", "/"), next(contents) if has_content else ()


@dataclass
class _Block:
    """A compressed stream of concatenated files. `members` lists the size and checksum of each."""

    offset: int
    packed_size: int
    packed_checksum: int | None
    method: bytes
    properties: bytes
    members: list[tuple[int, int | None]] = field(default_factory=list)


class _HeaderReader(BytesIO):
    """A reader for the variable-length integers, bit flags and checksums in a 7z header."""

    def take(self, count: int) -> bytes:
        _require(
            count <= self.getbuffer().nbytes - self.tell(), "the header is cut short"
        )
        return self.read(count)

    def accept(self, tag: int) -> bool:
        matched = self.getbuffer()[self.tell() : self.tell() + 1] == bytes([tag])
        self.read(matched)
        return matched

    def expect(self, tag: int) -> None:
        _require(self.accept(tag), "the header has an unexpected section")

    def number(self) -> int:
        first_byte = self.take(1)[0]
        extra_bytes = 8 - (first_byte ^ 0xFF).bit_length()
        return (first_byte & 0xFF >> extra_bytes) << 8 * extra_bytes | int.from_bytes(
            self.take(extra_bytes), "little"
        )

    def flags(self, count: int) -> list[bool]:
        bitmap = self.take((count + 7) // 8)
        return [bool(bitmap[i // 8] << i % 8 & 0x80) for i in range(count)]

    def checksums(self, count: int) -> list[int | None]:
        if not self.accept(PropertyId.CHECKSUMS):
            return [None] * count
        defined = [True] * count if self.number() else self.flags(count)
        return [
            int.from_bytes(self.take(4), "little") if is_defined else None
            for is_defined in defined
        ]


def _read_header(archive: BinaryIO) -> _HeaderReader:
    signature_header = b"".join(_read_span(archive, 0, OPENING_BYTES))
    signature, start_header_crc, offset, size, checksum = struct.unpack(
        OPENING, signature_header
    )
    _require(
        signature == SIGNATURE
        and zlib.crc32(signature_header[12:]) == start_header_crc,
        "not a 7z archive",
    )
    header = _HeaderReader(
        b"".join(
            _verify_checksum(
                _read_span(archive, OPENING_BYTES + offset, size), checksum
            )
        )
    )
    if header.accept(PropertyId.PACKED_HEADER):
        contents = (
            content
            for block in _read_blocks(header)
            for content in _unpack(archive, block)
        )
        header = _HeaderReader(
            b"".join(chunk for content in contents for chunk in content)
        )
    if size:
        header.expect(PropertyId.HEADER)
    return header


def _read_blocks(header: _HeaderReader) -> list[_Block]:
    offset, packed_streams = OPENING_BYTES, []
    if header.accept(PropertyId.PACK_INFO):
        offset += header.number()
        count = header.number()
        header.expect(PropertyId.SIZES)
        packed_streams = list(
            zip([header.number() for _ in range(count)], header.checksums(count))
        )
        header.expect(PropertyId.END)
    blocks = []
    if header.accept(PropertyId.UNPACK_INFO):
        header.expect(PropertyId.BLOCKS)
        _require(
            header.number() == len(packed_streams) and not header.number(),
            "unsupported stream layout",
        )
        for size, checksum in packed_streams:
            blocks.append(_Block(offset, size, checksum, *_read_method(header)))
            offset += size
        header.expect(PropertyId.UNPACKED_SIZES)
        for block, size, checksum in zip(
            blocks, [header.number() for _ in blocks], header.checksums(len(blocks))
        ):
            block.members = [(size, checksum)]
        header.expect(PropertyId.END)
    if header.accept(PropertyId.SUBSTREAMS):
        _split_solid_blocks(header, blocks)
    header.expect(PropertyId.END)
    return blocks


def _read_method(header: _HeaderReader) -> tuple[bytes, bytes]:
    _require(header.number() == 1, "encryption and filter chains are not supported")
    coder_flags = header.take(1)[0]
    method = header.take(coder_flags & 0x0F)
    properties = header.take(header.number()) if coder_flags & 0x20 else b""
    _require(
        (method, len(properties)) in ((STORED, 0), (LZMA, 5), (LZMA2, 1)),
        "unsupported compression method",
    )
    return method, properties


def _split_solid_blocks(header: _HeaderReader, blocks: list[_Block]) -> None:
    """Set each block's member sizes and CRCs. The last size is implicit; a single member may reuse the block's CRC."""
    counts = (
        [header.number() for _ in blocks]
        if header.accept(PropertyId.MEMBER_COUNTS)
        else [1] * len(blocks)
    )
    header.accept(PropertyId.SIZES)
    for block, count in zip(blocks, counts):
        if count != 1:
            sizes = [header.number() for _ in range(count - 1)]
            block.members = [
                (size, None) for size in (*sizes, block.members[0][0] - sum(sizes))
            ][:count]
    checksums = iter(
        header.checksums(
            sum(crc is None for block in blocks for _, crc in block.members)
        )
    )
    for block in blocks:
        block.members = [
            (size, next(checksums) if crc is None else crc)
            for size, crc in block.members
        ]
    header.expect(PropertyId.END)


def _read_files(header: _HeaderReader) -> list[tuple[str, bool]]:
    """Return (name, has_content) for each file, skipping folders (entries with no content and no empty-file flag)."""
    count, sections = header.number(), {}
    while (tag := header.number()) != PropertyId.END:
        sections[tag] = header.take(header.number())
    names = (
        sections.get(PropertyId.NAMES, b"")[1:]
        .decode("utf-16-le", "replace")
        .split("\0")[:-1]
    )
    _require(len(names) == count, "members have no names")
    empty_flags = _HeaderReader(
        sections.get(PropertyId.EMPTY_STREAMS, bytes(count))
    ).flags(count)
    file_flags = iter(
        _HeaderReader(sections.get(PropertyId.EMPTY_FILES, bytes(count))).flags(
            sum(empty_flags)
        )
    )
    return [
        (name, not is_empty)
        for name, is_empty in zip(names, empty_flags)
        if not is_empty or next(file_flags)
    ]


def _unpack(archive: BinaryIO, block: _Block) -> Iterator[Iterator[bytes]]:
    """Decompress a block and split its stream into one chunk iterator per member."""
    read_packed = partial(_read_span, archive, block.offset, block.packed_size)
    if block.packed_checksum is not None:
        deque(_verify_checksum(read_packed(), block.packed_checksum), maxlen=0)
    stream = (
        read_packed() if block.method == STORED else _decompress(read_packed(), block)
    )
    buffer = memoryview(b"")

    def read_member(size: int) -> Iterator[bytes]:
        nonlocal buffer
        while size:
            buffer = buffer or memoryview(next(stream, b""))
            _require(size > 0 and len(buffer) > 0, "a member is cut short")
            chunk, buffer = buffer[:size], buffer[size:]
            size -= len(chunk)
            yield chunk

    return (
        _verify_checksum(read_member(size), checksum)
        for size, checksum in block.members
    )


def _decompress(chunks: Iterable[bytes], block: _Block) -> Iterator[bytes]:
    props_byte = block.properties[0]
    if block.method == LZMA:
        options = {
            "id": lzma.FILTER_LZMA1,
            "lc": props_byte % 9,
            "lp": props_byte // 9 % 5,
            "pb": props_byte // 45,
        }
        dict_size = int.from_bytes(block.properties[1:], "little")
    else:
        options = {"id": lzma.FILTER_LZMA2}
        dict_size = (2 + props_byte % 2) << (props_byte // 2 + 11)
    options["dict_size"] = max(
        4096, min(dict_size, sum(size for size, _ in block.members), 0xFFFFFFFF)
    )
    try:
        decoder = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[options])
        for chunk in chunks:
            while not decoder.eof and (
                decompressed := decoder.decompress(chunk, CHUNK_BYTES)
            ):
                chunk = b""
                yield decompressed
    except lzma.LZMAError as error:
        raise UnreadableArchive(f"compressed data is damaged: {error}") from error


def _read_span(archive: BinaryIO, offset: int, size: int) -> Iterator[bytes]:
    _require(offset + size <= archive.seek(0, SEEK_END), "the archive is cut short")
    archive.seek(offset)
    for bytes_read in range(0, size, CHUNK_BYTES):
        yield archive.read(min(CHUNK_BYTES, size - bytes_read))


def _verify_checksum(chunks: Iterable[bytes], expected: int | None) -> Iterator[bytes]:
    checksum = 0
    for chunk in chunks:
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    _require(expected in (None, checksum), "a checksum does not match")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnreadableArchive(message)
