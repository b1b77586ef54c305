"""Serialize slices of an integer table into binary shuffle payloads (parcels), at a bounded cost per column.

As a model's shard count grows, each block of texts produces more, smaller parcels. Long parcels are
compressed individually. Short ones are varint-encoded in a single vectorized pass, which avoids the
overhead of a Python call and a header per parcel.
"""

import numpy as np
import pyarrow as pa

from pointlab.llm.array_files import compressed, decompress_arrays
from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.tasks import flatten_to_bytes, array_from_offsets

MIN_COMPRESSED = 512
# Marker byte that starts a varint-encoded parcel. Compressed parcels start with their array count.
SHORT = 0

_DIGIT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def serialise_table(table: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a uint64 table into slices of `sizes` columns and serialize each as a parcel."""
    is_long = sizes >= MIN_COMPRESSED
    long_slices = zip(lengths_to_offsets(sizes)[:-1][is_long], sizes[is_long])
    long_parcels = pa.array(
        [
            _compress_table(table[:, start : start + size])
            for start, size in long_slices
        ],
        pa.binary(),
    )

    data, offsets = _encode_varints(table.T[np.repeat(~is_long, sizes)].ravel())
    offsets = offsets[len(table) * lengths_to_offsets(sizes[~is_long])]
    short_parcels = array_from_offsets(
        np.insert(data, offsets[:-1], SHORT), offsets + np.arange(len(offsets))
    )
    return pa.concat_arrays([short_parcels.cast(pa.binary()), long_parcels]).take(
        np.argsort(np.argsort(is_long, kind="stable"))
    )


def deserialise_table(parcels: pa.Array, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode parcels and concatenate them column-wise. Return the `n_rows`-row table and each parcel's column count."""
    data, offsets = flatten_to_bytes(parcels)
    is_long = data[offsets[:-1]] != SHORT
    long_parts = [
        _decompress_table(parcel) for parcel in parcels.filter(is_long).to_pylist()
    ]
    data, offsets = flatten_to_bytes(parcels.filter(~is_long))
    values, starts = _decode_varints(np.delete(data, offsets[:-1]))

    sizes = np.empty(len(parcels), np.int64)
    sizes[is_long] = [part.shape[1] for part in long_parts]
    sizes[~is_long] = (
        np.diff(np.searchsorted(starts, offsets - np.arange(len(offsets)))) // n_rows
    )
    table = np.empty((n_rows, sizes.sum()), np.uint64)
    table.T[np.repeat(~is_long, sizes)] = values.reshape(-1, n_rows)
    for start, part in zip(lengths_to_offsets(sizes)[:-1][is_long], long_parts):
        table[:, start : start + part.shape[1]] = part
    return table, sizes


def _compress_table(table: np.ndarray) -> bytes:
    """Compress a table, storing hashes (top bit set) separately so that small values can use a narrower type."""
    is_hash = table.view(np.int64) < 0
    return compressed(table[is_hash], *np.where(is_hash, 0, table + 1))


def _decompress_table(parcel: bytes) -> np.ndarray:
    hashes, *rows = decompress_arrays(parcel)
    table = np.stack(rows) - 1
    table[table < 0] = hashes
    return table.view(np.uint64)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints. Return the bytes and the value offsets."""
    offsets = lengths_to_offsets(1 + np.searchsorted(_DIGIT_LIMITS, values, "right"))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions.compress(has_more) + 1
        values = values.compress(has_more) >> 7
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints`. Return the values and their start offsets."""
    starts = np.append(0, np.flatnonzero(data < 0x80) + 1)[:-1]
    values = (data[starts] & 0x7F).astype(np.uint64)
    pending = np.flatnonzero(data[starts] >= 0x80)
    for byte_index in range(1, len(_DIGIT_LIMITS) + 1):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 0x7F).astype(np.uint64) << 7 * byte_index
        pending = pending.compress(next_bytes >= 0x80)
    return values, starts
