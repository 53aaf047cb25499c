"""SimHash (Charikar, 2002): 64-bit text fingerprints from a weighted bitwise majority of term hashes."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, lower, lpad

BITS = 64

# Matches the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 14


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Hash each space-joined shingle of ``shingle_size`` words with XXH64.

    Shorter input gives a single shingle, and empty input gives none.
    """
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def compute_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that has a strict weighted majority among the hashes.

    Weights must be whole numbers so that the result does not depend on floating-point summation order.
    """
    bit_weights = np.zeros(BITS)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(start, start + _VOTE_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        bit_weights += np.einsum("i,ij->j", weights[batch], bits)
    return int(
        np.packbits(2 * bit_weights > weights.sum(), bitorder="little").view("<i8")[0]
    )


def fingerprint_column(text: Column, fingerprint_func: Callable[[str], int]) -> Column:
    """Apply ``fingerprint_func`` in an Arrow UDF that returns a bigint, treating null text as empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_func(text.as_py() or "") for text in texts], pa.int64()
        )

    return arrow_udf(fingerprint_batch, "bigint")(text)


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format the fingerprint as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))
