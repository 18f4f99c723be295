"""64-bit word hashing, and Bloom filters that let tasks check if a table may contain a digest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright, shiftrightunsigned

MAX_FILTER_CELLS = 1 << 22

# This load factor gives a false positive rate of about 1%.
_DIGESTS_PER_CELL = 4

# A digest's upper 32 bits select the cell; the six bits at each offset select a bit within it.
_BIT_OFFSETS = (0, 6, 12)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def hash_words(words: pa.Array) -> np.ndarray:
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_digests = map(
        xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_digests, np.uint64)[dict_encoded.indices.to_numpy()]


def token_digests(tokens: pa.StringArray) -> np.ndarray:
    """Hash tokens by reading up to 16 bytes as two integers.

    Faster than ``hash_words``, but produces different digests.
    """
    _, offset_buffer, data_buffer = tokens.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(tokens) + 1, 4 * tokens.offset)
    starts = offsets[:-1].astype(np.intp)
    sizes = np.diff(offsets).astype(np.intp)
    padded = np.append(
        np.frombuffer(data_buffer or b"", np.uint8), np.zeros(16, np.uint8)
    )
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    head = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    tail = uint64_view[8:][starts] & _LOW_BYTE_MASKS.take(sizes - 8, mode="clip")
    long_indices = np.flatnonzero(sizes > 16)
    tail[long_indices] = hash_words(tokens.take(long_indices))

    digests = ~sizes.astype(np.uint64)
    for part in (0, head, tail, 0):
        digests ^= part
        digests *= _HASH_MIX_MULTIPLIER
        digests ^= digests >> 32
    return digests


def build_bloom_filter(
    df: DataFrame, n_rows: int, max_cells: int = MAX_FILTER_CELLS
) -> np.ndarray:
    """Build a Bloom filter on ``digest`` sized for ``n_rows``; false positives rise as it fills."""
    bloom_filter = np.zeros(min(n_rows // _DIGESTS_PER_CELL + 1, max_cells), np.uint64)
    cell_index = shiftright(
        shiftrightunsigned("digest", 32) * len(bloom_filter), 32
    ).cast("int")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int((digest >> {n}) & 63))" for n in _BIT_OFFSETS)
    )
    cell_masks = (
        df.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom_filter[cell_masks["cell"].to_numpy()] = (
        cell_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the digests that may be in the Bloom filter."""
    digests = digests.view(np.uint64)
    bitmasks = np.bitwise_or.reduce([1 << (digests >> n & 63) for n in _BIT_OFFSETS])
    return (
        bloom_filter[(digests >> 32) * len(bloom_filter) >> 32] & bitmasks
    ) == bitmasks
