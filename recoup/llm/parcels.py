"""Count and look up short strings, packing many into each row to reduce shuffle overhead.

A corpus has about as many n-grams as words, and the per-row overhead far exceeds the size of an
n-gram. Each batch therefore hash-partitions its distinct strings into buckets and emits one
compressed row (a parcel) per bucket. Strings are always compared in full, never by hash alone.
They must not contain newlines.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from recoup.llm.rows import text_or_empty

PARCEL_SCHEMA = "bucket int, n_bytes int, strings binary"

# Target input text size per bucket. A task holds one bucket in memory at a time.
_TEXT_BYTES_PER_BUCKET = 8 << 20

_CODEC = "zstd"


class PartitionedStrings(NamedTuple):
    """The ``parcels`` of one batch, with strings indexed consecutively across parcels.

    ``borders`` holds the parcel offsets, and ``places`` maps each input string to its index.
    """

    parcels: pa.RecordBatch
    borders: np.ndarray
    places: np.ndarray

    def carrying(self, **values: np.ndarray) -> pa.RecordBatch:
        """Return the parcels with each array (one value per distinct string) as a list column."""
        parcels = self.parcels
        for name, flat in values.items():
            parcels = parcels.append_column(
                name, pa.ListArray.from_arrays(self.borders, flat)
            )
        return parcels


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the bucket count from the text size, using at least one per shuffle partition."""
    n_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET)


def partition_strings(
    strings: pa.Array,
    hashes: np.ndarray,
    n_buckets: int,
    keys: np.ndarray | None = None,
) -> PartitionedStrings:
    """Partition strings into parcels, deduplicating first so that frequent ones don't cause skew.

    Buckets are assigned from ``hashes``, unless ``keys`` provides separate hashes to partition by.
    """
    keys = hashes if keys is None else keys
    buckets = ((keys >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    indices, inverse = _deduplicate_codes(pd.factorize(hashes)[0], buckets)
    distinct = strings.take(indices)
    if not distinct.take(inverse).equals(strings):
        # Hash collision: fall back to deduplicating by value.
        indices, inverse = _deduplicate_codes(
            strings.dictionary_encode().indices.to_numpy(), buckets
        )
        distinct = strings.take(indices)

    bucket_ids, starts = np.unique(buckets[indices], return_index=True)
    offsets = np.append(starts, len(indices))
    payloads = pc.binary_join(pa.ListArray.from_arrays(offsets, distinct), "\n")
    codec = pa.Codec(_CODEC)
    compressed = [
        codec.compress(payload.as_buffer(), asbytes=True) for payload in payloads
    ]
    parcels = {
        "bucket": bucket_ids.astype(np.int32),
        "n_bytes": pc.binary_length(payloads),
        "strings": pa.array(compressed, pa.binary()),
    }
    return PartitionedStrings(pa.record_batch(parcels), offsets, inverse)


def aggregate_counts(parcels: DataFrame, min_count: int) -> DataFrame:
    """Sum ``counts`` into a ``count`` per ``string``, keeping totals of at least ``min_count``."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        encoded = _opened(bucket).flatten().dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals, encoded.indices.to_numpy(), flatten_list_column(bucket, "counts")
        )
        return pa.table({"string": encoded.dictionary, "count": totals}).filter(
            totals >= min_count
        )

    return parcels.groupBy("bucket").applyInArrow(
        sum_counts, "string string, count bigint"
    )


def _with_positions(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return strings, np.arange(len(strings))


def look_up(
    query_df: DataFrame,
    lookup_df: DataFrame,
    split_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = _with_positions,
) -> DataFrame:
    """Replace the strings in the ``query_df`` parcels with their values from ``lookup_df``.

    Unmatched strings get zeros, and other columns of ``query_df`` are preserved. ``split_fn`` may
    split strings into parts, returning the parts and the parent index of each. A string then gets
    the sum over the parts that have a match in its bucket.
    """
    passthrough_schema = query_df.drop("n_bytes", "strings").schema
    value_schema = lookup_df.drop("bucket", "n_bytes", "strings").schema

    def join_bucket(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        strings = _opened(queries)
        encoded = strings.flatten().dictionary_encode()
        parts, parent_indices = split_fn(encoded.dictionary)
        match_indices = (
            pc.index_in(parts, _opened(lookup).flatten()).fill_null(-1).to_numpy()
        )
        result = queries.select(passthrough_schema.names)
        for name in value_schema.names:
            values = np.append(flatten_list_column(lookup, name), 0)
            sums = np.zeros(len(encoded.dictionary), values.dtype)
            np.add.at(sums, parent_indices, values[match_indices])
            flat = sums[encoded.indices.to_numpy()]
            result = result.append_column(
                name, pa.ListArray.from_arrays(strings.offsets, flat)
            )
        return result

    buckets = query_df.groupBy("bucket").cogroup(lookup_df.groupBy("bucket"))
    return buckets.applyInArrow(
        join_bucket, StructType([*passthrough_schema, *value_schema])
    )


def flatten_list_column(parcels: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single array, in parcel order."""
    return pc.list_flatten(parcels[name]).to_numpy()


def _deduplicate_codes(
    codes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct code, sorted by bucket, and the inverse indices.

    Within a bucket, codes are sorted by frequency so that their counts compress well.
    """
    indices = np.empty(codes.max(initial=-1) + 1, np.intp)
    indices[codes] = np.arange(len(codes))
    counts = np.bincount(codes)
    order = np.lexsort(
        (counts.astype(np.min_scalar_type(counts.max(initial=0))), buckets[indices])
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return indices[order], ranks[codes]


def _opened(parcels: pa.Table) -> pa.ListArray:
    codec = pa.Codec(_CODEC)
    compressed = zip(parcels["strings"].to_pylist(), parcels["n_bytes"].to_pylist())
    payloads = [
        codec.decompress(data, n_bytes, asbytes=True) for data, n_bytes in compressed
    ]
    return pc.split_pattern(pa.array(payloads, pa.binary()).view(pa.string()), "\n")
