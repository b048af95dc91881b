"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Each delta is split into a unary-coded quotient and a fixed-width remainder. For random values this takes about
log2(mean delta) + 1.5 bits per value.
"""

import math
import struct

import numpy as np

# Number of values, followed by the remainder width in bits.
HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode one or more sorted, non-negative integers as a header, all remainders, then all quotients."""
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.mean() * math.log(2)).bit_length() - 1, 0)
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(bool)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, bool)
    quotients[stop_positions] = True
    return (
        struct.pack(HEADER_FORMAT, len(values), width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` into the original integers."""
    count, width = struct.unpack_from(HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
