"""Lossless array compression to reduce shuffle and storage size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_DECIMAL_SCALES = (1, 100, 1_000_000)
_RAW_BITS_SCALE = 0


def decimal_scale(values: np.ndarray) -> int | None:
    """Return a supported power of ten that losslessly scales all values to integers, or None."""
    sample = values[:: 1 + len(values) // 32]
    return next(
        (
            s
            for s in _DECIMAL_SCALES
            if _is_lossless_at_scale(sample, s) and _is_lossless_at_scale(values, s)
        ),
        None,
    )


def delta_encode(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Delta-encode doubles, returning the integer deltas and their scale.

    Values are converted to fixed point if that is lossless; otherwise their raw bits are used.
    Deltas are zigzag-encoded (sign in the lowest bit), so small deltas of either sign stay small.
    """
    scale = decimal_scale(values) or _RAW_BITS_SCALE
    integers = (
        np.rint(values * scale).astype(np.int64) if scale else values.view(np.int64)
    )
    deltas = integers.copy()
    deltas[1:] -= integers[:-1]
    return (deltas << 1) ^ (deltas >> 63), scale


def delta_decode(deltas: np.ndarray, scale: int) -> np.ndarray:
    integers = ((deltas.view(np.uint64) >> 1).view(np.int64) ^ -(deltas & 1)).cumsum()
    return integers / scale if scale else integers.view(float)


def pack_integers(arrays: Sequence[np.ndarray]) -> bytes:
    """Split int64 arrays into byte planes (byte stream split) and compress them with zstd."""
    byte_planes = []
    for array in arrays:
        width = (int(array.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        byte_planes.append(
            np.ascontiguousarray(array, "<i8").view("u1").reshape(-1, 8).T[:width]
        )
    shapes = np.array([planes.shape for planes in byte_planes], "<u4").tobytes()
    payload = pa.compress(
        b"".join(planes.copy().tobytes() for planes in byte_planes),
        "zstd",
        asbytes=True,
    )
    return bytes([len(arrays)]) + shapes + payload


def unpack_integers(packed: bytes) -> list[np.ndarray]:
    shapes = (
        np.frombuffer(packed, "<u4", 2 * packed[0], offset=1).reshape(-1, 2).tolist()
    )
    size = sum(width * length for width, length in shapes)
    payload = np.frombuffer(
        pa.decompress(packed[1 + 8 * packed[0] :], size, "zstd", True), "u1"
    )
    arrays = []
    for width, length in shapes:
        array = np.zeros((length, 8), "u1")
        for byte_index in range(width):
            array[:, byte_index], payload = payload[:length], payload[length:]
        arrays.append(array.view("<i8").ravel())
    return arrays


def _is_lossless_at_scale(values: np.ndarray, scale: int) -> bool:
    in_safe_range = np.abs(values).max(initial=0) < 2**53 / scale
    return bool(in_safe_range and (np.rint(values * scale) / scale == values).all())
