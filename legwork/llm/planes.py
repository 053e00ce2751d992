"""Bit-plane and byte-plane compression for blocks of token ids.

A plane holds the same bit or byte position of every id in the block. Frequent tokens have small
ids, so the high-order planes are nearly constant. Each plane is entropy-coded separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class PlaneCodec:
    """Codec that splits ``id_bits``-bit ids into planes of ``plane_bits`` bits (1 or 8)."""

    id_bits: int
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or not 1 <= self.id_bits <= 32:
            raise ValueError("plane_bits must be 1 or 8, and ids must fit in 32 bits")

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress ``ids`` into one Zstandard frame per plane, least significant plane first."""
        if len(ids) and int(ids.max()) >> self.id_bits:
            raise ValueError(f"the id {ids.max()} does not fit in {self.id_bits} bits")
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        frames = []
        for shift in range(0, self.id_bits, self.plane_bits):
            plane = (ids >> shift).astype(np.uint8)
            packed = np.packbits(plane & 1) if self.plane_bits == 1 else plane
            frames.append(compressor.compress(packed))
        return frames

    def decompress(self, frames: Sequence[bytes], count: int) -> np.ndarray:
        """Decode ``count`` ids from the output of :meth:`compress`. Raises on a corrupt frame."""
        decompressor = zstandard.ZstdDecompressor()
        ids = np.zeros(count, np.uint32)
        for shift, frame in zip(
            range(0, self.id_bits, self.plane_bits), frames, strict=True
        ):
            plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
            values = (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            )
            ids |= values.astype(np.uint32) << shift
        return ids
