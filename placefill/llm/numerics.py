"""Shared executor-side helpers: ragged arrays, size-bounded text chunks and an optimiser."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 divided by the golden ratio), which mixes low bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of a few megabytes, never splitting a text. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    chunk_ids = utf8_bytes(texts)[1][:-1] // _BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)
