"""The token shard file format: fixed-width bit packing in blocks, with an index for random access.

All integers are little-endian. A shard contains, in order:

- blocks of ``block_ids`` token ids (the last may be shorter), ``bits`` bits per id, least significant bit first
- the byte offset of each block, followed by the end offset of the last block, as int64
- the document index: each document's id, a flag for whether the id is non-null, and its end offset in tokens
- the footer: ``bits``, ``block_ids``, the token count, the document count, and ``MAGIC``
"""

import math
import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np

MAGIC = b"TOKPACK1"
BLOCK_IDS = 65_536

_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def _byte_shifts(bits: int) -> list[tuple[int, int, int]]:
    """Return (lane, byte, the byte's bit offset in the id) for each byte an id overlaps. Eight ids fill ``bits`` bytes."""
    return [
        (lane, byte, 8 * byte - lane * bits)
        for lane in range(8)
        for byte in range(lane * bits // 8, math.ceil((lane + 1) * bits / 8))
    ]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, up to 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    lanes = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane, byte, shift in _byte_shifts(bits):
        packed[:, byte] |= (
            lanes[:, lane] >> shift if shift >= 0 else lanes[:, lane] << -shift
        ).astype(np.uint8)
    return packed.tobytes()[: math.ceil(len(ids) * bits / 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from bit-packed data."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    packed = (
        np.frombuffer(data + bytes(-len(data) % bits), np.uint8)
        .reshape(-1, bits)
        .astype(np.uint32)
    )
    lanes = np.zeros((len(packed), 8), "<u4")
    for lane, byte, shift in _byte_shifts(bits):
        lanes[:, lane] |= (
            packed[:, byte] << shift if shift >= 0 else packed[:, byte] >> -shift
        )
    return lanes.ravel()[:count] & ((1 << bits) - 1)


def write_shard(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    bits: int,
    block_ids: int = BLOCK_IDS,
) -> tuple[int, int]:
    """Stream (document id, token ids) pairs to a file and return the document and token counts."""
    block_offsets = [0]
    index = []
    pending = [np.empty(0, np.uint32)]
    n_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_ids):
            block_offsets.append(
                block_offsets[-1]
                + file.write(pack(ids[start : start + block_ids], bits))
            )

    for doc_id, ids in documents:
        pending.append(ids)
        n_ids += len(ids)
        index.append((doc_id or 0, doc_id is not None, n_ids))
        if n_ids >= len(block_offsets) * block_ids:
            buffered_ids = np.concatenate(pending)
            full_blocks, remainder = np.split(
                buffered_ids, [len(buffered_ids) - n_ids % block_ids]
            )
            write_blocks(full_blocks)
            pending = [remainder]
    write_blocks(np.concatenate(pending))
    file.write(
        np.array(block_offsets, "<i8").tobytes()
        + np.array(index, _DOCUMENT_DTYPE).tobytes()
    )
    file.write(struct.pack(_FOOTER_FORMAT, bits, block_ids, n_ids, len(index), MAGIC))
    return len(index), n_ids


class Shard:
    """Random-access reader for an open shard. It depends only on NumPy, so training loops can use it too.

    Attributes:
        doc_ids: the document ids, in file order.
        bounds: each document's start offset in tokens, followed by the total token count.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER_BYTES, 2)
        self.bits, self.block_ids, self.n_ids, n_documents, magic = struct.unpack(
            _FOOTER_FORMAT, file.read(_FOOTER_BYTES)
        )
        if magic != MAGIC:
            raise ValueError("the file is not a complete token shard")
        n_offsets = math.ceil(self.n_ids / self.block_ids) + 1
        file.seek(
            -_FOOTER_BYTES - _DOCUMENT_DTYPE.itemsize * n_documents - 8 * n_offsets, 2
        )
        self._block_offsets = np.frombuffer(file.read(8 * n_offsets), "<i8").tolist()
        index = np.frombuffer(
            file.read(_DOCUMENT_DTYPE.itemsize * n_documents), _DOCUMENT_DTYPE
        )
        self.doc_ids = np.ma.masked_array(index["doc_id"], ~index["has_id"])
        self.bounds = np.append(0, index["end"])

    def _block(self, block_idx: int) -> np.ndarray:
        start, end = self._block_offsets[block_idx : block_idx + 2]
        self._file.seek(start)
        count = min(self.block_ids, self.n_ids - block_idx * self.block_ids)
        return unpack(self._file.read(end - start), self.bits, count)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} lie outside a shard of {self.n_ids}"
            )
        first_block, offset = divmod(start, self.block_ids)
        blocks = [
            self._block(block_idx)
            for block_idx in range(first_block, math.ceil(end / self.block_ids))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]

    def document(self, doc_idx: int) -> np.ndarray:
        """Return the token ids of the document at index ``doc_idx`` in this shard."""
        return self.ids(*self.bounds[doc_idx : doc_idx + 2].tolist())
