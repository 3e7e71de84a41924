"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 256. Each block stores its minimum and every value's delta from that
minimum, bit-packed at the width needed for a chosen percentile of the deltas. The high bits of
larger deltas are stored in an exception list. All numbers are little-endian:

    header      the value count (8 bytes) and the bytes per exception (1 byte)
    index       one entry per block plus an end sentinel: the minimum, the offset of the first bit
                plane and the offset of the first exception (4 bytes each)
    planes      32 bytes per block and bit: that bit of all 256 deltas, least significant first
    positions   per exception, its position within the block (1 byte)
    exceptions  per exception, the bits above the block's bit width
"""

from __future__ import annotations

import math
import struct

import numpy as np

BLOCK_SIZE = 256
DEFAULT_PERCENTILE = 90

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_FORMAT = "<QB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


def pack(values: np.ndarray, percentile: float = DEFAULT_PERCENTILE) -> bytes:
    """Encode `values` so that at least `percentile` percent of each block needs no exception."""
    padded = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    )
    blocks = padded.reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = max(math.ceil(percentile * BLOCK_SIZE / 100) - 1, 0)
    bit_widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(
        np.uint32
    )

    plane_mask = np.arange(bit_widths.max(initial=0)) < bit_widths[:, None]
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0, axis=1)

    high_bits = deltas >> bit_widths[:, None]
    block_ids, positions = np.nonzero(high_bits)
    exceptions = high_bits[block_ids, positions]
    exceptions = exceptions.astype(
        np.min_scalar_type(exceptions.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minima
    index["plane"][1:] = np.cumsum(bit_widths)
    index["exception"] = np.searchsorted(block_ids, np.arange(len(index)))
    sections = (index, planes[plane_mask], positions.astype(np.uint8), exceptions)
    header = struct.pack(_HEADER_FORMAT, len(values), exceptions.itemsize)
    return header + b"".join(section.tobytes() for section in sections)


def unpack(
    packed: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the values in `[start, stop)`, decoding only the blocks that contain them."""
    count, exception_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    index = np.frombuffer(
        packed, _INDEX_DTYPE, -(-count // BLOCK_SIZE) + 1, _HEADER_BYTES
    )
    body = np.frombuffer(packed, np.uint8, offset=_HEADER_BYTES + index.nbytes)
    section_sizes = int(index["plane"][-1]) * _PLANE_BYTES, int(index["exception"][-1])
    stored_planes, positions, exceptions = np.split(body, np.cumsum(section_sizes))

    start, stop, _ = slice(start, stop).indices(count)
    first_block = start // BLOCK_SIZE
    index = index[first_block : max(-(-stop // BLOCK_SIZE), first_block) + 1]
    bit_widths = np.diff(index["plane"])
    plane_mask = np.arange(bit_widths.max(initial=0)) < bit_widths[:, None]
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = stored_planes.reshape(-1, _PLANE_BYTES)[
        index["plane"][0] : index["plane"][-1]
    ]
    blocks = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(plane_mask.shape[1])):
        blocks <<= 1
        blocks |= np.unpackbits(planes[:, bit], axis=1)

    exception_slice = slice(index["exception"][0], index["exception"][-1])
    block_ids = np.repeat(np.arange(len(bit_widths)), np.diff(index["exception"]))
    high_bits = exceptions.view(f"<u{exception_bytes}")[exception_slice].astype(
        np.uint32
    )
    blocks[block_ids, positions[exception_slice]] |= high_bits << bit_widths[block_ids]
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]
