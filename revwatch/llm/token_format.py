"""A file format that bit-packs token ids at the minimum width the vocabulary needs.

All numbers are little-endian. A file consists of:

1. Data blocks: ids packed least significant bit first. A group of eight ids takes exactly `width`
   bytes, and each block is padded to a whole number of groups.
2. Block index: each block's token offset and byte offset, plus a sentinel entry for the end.
3. Document index: each document's id, a non-null flag and its end token offset.
4. Footer: the entry counts of both indexes, the bit width and a file signature.

Reading any range of ids takes one block index lookup and one read per block.
"""

import os
import struct
from typing import BinaryIO

import numpy as np

from revwatch.llm.tokenizing import ID

BLOCK_IDS = 1 << 16

_GROUP = 8
_BLOCK_DTYPE = np.dtype([("first", "<i8"), ("offset", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_FOOTER = struct.Struct("<qqq8s")
_SIGNATURE = b"TOKBITS1"


def id_bit_width(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"the id {ids.max()} does not fit {width} bits")
    padded = np.pad(ids.astype(ID), (0, -len(ids) % _GROUP))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(
        -1, 8 * ID.itemsize
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the ids of all complete groups, using one strided view per position in a group."""
    padded = packed + bytes(width + 8)
    n_groups = len(packed) // width
    ids = np.empty((n_groups, _GROUP), ID)
    for lane in range(_GROUP):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, (width,))
        ids[:, lane] = words >> shift & (1 << width) - 1
    return ids.ravel()


class TokenWriter:
    """Appends documents to a binary stream. The file is readable once `finish` has been called."""

    def __init__(
        self, stream: BinaryIO, width: int, block_ids: int = BLOCK_IDS
    ) -> None:
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._blocks = [(0, 0)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    @property
    def n_tokens(self) -> int:
        return self._blocks[-1][0]

    def append(
        self, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and their concatenated token ids."""
        end_offsets = self.n_tokens + np.cumsum(lengths)
        entries = [
            (doc_id or 0, doc_id is not None, end)
            for doc_id, end in zip(doc_ids, end_offsets)
        ]
        self._documents.append(np.array(entries, _DOCUMENT_DTYPE))
        for start in range(0, len(ids), self._block_ids):
            block = ids[start : start + self._block_ids]
            token_offset, byte_offset = self._blocks[-1]
            bytes_written = self._stream.write(pack_bits(block, self._width))
            self._blocks.append(
                (token_offset + len(block), byte_offset + bytes_written)
            )

    def finish(self) -> int:
        """Write the indexes and the footer, and return the number of documents."""
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            _FOOTER.pack(len(self._blocks), len(documents), self._width, _SIGNATURE)
        )
        return len(documents)


class TokenReader:
    """Provides random access to a token file through any seekable binary stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, os.SEEK_END) - _FOOTER.size
        if footer_offset < 0 or not self._bytes(footer_offset, _FOOTER.size).endswith(
            _SIGNATURE
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self.width, _ = _FOOTER.unpack(
            self._bytes(footer_offset, _FOOTER.size)
        )
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_data = self._bytes(footer_offset - index_size, index_size)
        self._blocks = np.frombuffer(index_data, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(index_data[self._blocks.nbytes :], _DOCUMENT_DTYPE)
        self.doc_ids = np.ma.array(
            documents["doc_id"].copy(), mask=~documents["has_id"]
        )
        self.bounds = np.concatenate([[0], documents["end"]])

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position `index` in the file."""
        return self.read(self.bounds[index], self.bounds[index + 1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`) in the file."""
        token_offsets = self._blocks["first"]
        byte_offsets = self._blocks["offset"]
        if not 0 <= start <= end <= token_offsets[-1]:
            raise IndexError(
                f"the file has {token_offsets[-1]} ids, so none from {start} to {end}"
            )
        chunks = [np.empty(0, ID)]
        for block in range(
            token_offsets.searchsorted(start, "right") - 1,
            token_offsets.searchsorted(end),
        ):
            low, high = (
                np.clip([start, end], token_offsets[block], token_offsets[block + 1])
                - token_offsets[block]
            )
            first_group = low // _GROUP
            n_groups = -(-high // _GROUP) - low // _GROUP
            packed = self._bytes(
                byte_offsets[block] + first_group * self.width, n_groups * self.width
            )
            chunks.append(unpack_bits(packed, self.width)[low % _GROUP :][: high - low])
        return np.concatenate(chunks)

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
