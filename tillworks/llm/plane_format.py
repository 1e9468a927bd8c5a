"""A compressed, random-access file format for token ids. All numbers are little-endian.

Ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, and each plane is stored
as a zstandard frame, because the high-order planes compress far better than the raw ids. The file contains:

1. the planes of every block, least significant first;
2. the chunk index: the start offset of every plane and the end offset of the last, as unsigned 64-bit integers;
3. the document index: one ``DOCUMENT_DTYPE`` record per document;
4. the footer (``FOOTER_FORMAT``): id count, document count, ids per block, bytes per id, bits per plane and ``MAGIC``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"
FOOTER_FORMAT = "<QQIBB8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
# Planes benefit from entropy coding, but gain little from the longer match search at higher levels.
COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class Layout:
    """Block encoding parameters: ids per block, bytes per id (2 or 4), and bits of each id per plane (1 or 8)."""

    block_ids: int = 2**16
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Not a valid layout: {self}")

    @property
    def dtype(self) -> str:
        return f"<u{self.id_bytes}"

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, block: bytes) -> list[bytes]:
        """Transpose a block of ids into byte planes or bit planes."""
        planes = np.frombuffer(block, np.uint8).reshape(-1, self.id_bytes).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        """Reconstruct a block of ``n_ids`` ids from its planes."""
        matrix = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
        if self.plane_bits == 1:
            bits = np.unpackbits(matrix, axis=1, count=n_ids, bitorder="little")
            matrix = np.packbits(bits, axis=0, bitorder="little")
        return sum(
            plane.astype(self.dtype) << 8 * byte_idx
            for byte_idx, plane in enumerate(matrix)
        )


class PlaneWriter:
    """Appends documents to an open file, buffering at most one block between calls."""

    def __init__(self, file: BinaryIO, layout: Layout):
        self.file, self.layout = file, layout
        self.n_ids, self.documents = 0, []
        self._pending, self._offsets = bytearray(), [0]
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document. ``ids`` must be packed as the layout's ``dtype``."""
        n_tokens = len(ids) // self.layout.id_bytes
        block_bytes = self.layout.block_ids * self.layout.id_bytes
        self.documents.append((doc_id or 0, doc_id is not None, n_tokens))
        self.n_ids += n_tokens
        self._pending += ids
        while len(self._pending) >= block_bytes:
            self._write_block(self._pending[:block_bytes])
            del self._pending[:block_bytes]

    def finish(self) -> None:
        """Flush the last block, then write both indexes and the footer."""
        if self._pending:
            self._write_block(self._pending)
        layout = self.layout
        self.file.write(np.array(self._offsets, "<u8").tobytes())
        self.file.write(np.array(self.documents, DOCUMENT_DTYPE).tobytes())
        footer_fields = (
            self.n_ids,
            len(self.documents),
            layout.block_ids,
            layout.id_bytes,
            layout.plane_bits,
        )
        self.file.write(pack(FOOTER_FORMAT, *footer_fields, MAGIC))

    def _write_block(self, block: bytes) -> None:
        for frame in map(self._compressor.compress, self.layout.to_planes(block)):
            self.file.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads an open file, decompressing only the requested blocks."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(0, 2)
        footer_offset = file.tell() - calcsize(FOOTER_FORMAT)
        footer = self._read(max(0, footer_offset), calcsize(FOOTER_FORMAT))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("Not a finished file of token ids")
        self.n_ids, n_documents, *layout_fields, _ = unpack(FOOTER_FORMAT, footer)
        self.layout = Layout(*layout_fields)

        doc_index_offset = footer_offset - n_documents * DOCUMENT_DTYPE.itemsize
        chunk_index_bytes = 8 * (
            -(-self.n_ids // self.layout.block_ids) * self.layout.planes + 1
        )
        self._documents = np.frombuffer(
            self._read(doc_index_offset, footer_offset - doc_index_offset),
            DOCUMENT_DTYPE,
        )
        self._offsets = np.frombuffer(
            self._read(doc_index_offset - chunk_index_bytes, chunk_index_bytes), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_block: tuple[int, np.ndarray | None] = (-1, None)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(f"The file has no ids {start} to {stop}")
        block_size = self.layout.block_ids
        blocks = range(start // block_size, (stop - 1) // block_size + 1)
        return np.concatenate(
            [
                self._block(i)[max(0, start - i * block_size) : stop - i * block_size]
                for i in blocks
            ]
        )

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (doc_id, start, ids) for each document in file order."""
        start = 0
        for doc_id, has_id, n_tokens in self._documents.tolist():
            yield doc_id if has_id else None, start, self.ids(start, start + n_tokens)
            start += n_tokens

    def _block(self, block_idx: int) -> np.ndarray:
        if self._last_block[0] != block_idx:
            layout = self.layout
            offsets = self._offsets[
                block_idx * layout.planes : (block_idx + 1) * layout.planes + 1
            ]
            frames = BytesIO(self._read(offsets[0], offsets[-1] - offsets[0]))
            planes = [
                self._decompressor.decompress(frames.read(end - start))
                for start, end in pairwise(offsets)
            ]
            n_ids = min(layout.block_ids, self.n_ids - block_idx * layout.block_ids)
            self._last_block = block_idx, layout.from_planes(planes, n_ids)
        return self._last_block[1]

    def _read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)
