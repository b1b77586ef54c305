"""Test that integer table serialisation is lossless for small, large and mixed-size payloads."""

import numpy as np
import pytest

from pointlab.llm import parcels
from pointlab.llm.parcels import MIN_COMPRESSED, serialise_table, deserialise_table

EDGE_VALUES = np.array(
    [value for bits in range(64) for value in (2**bits - 1, 2**bits)] + [2**64 - 1],
    np.uint64,
)


@pytest.mark.parametrize("n_rows", [1, 5])
@pytest.mark.parametrize(
    "sizes", [[], [0], [1], [900], [3, MIN_COMPRESSED, 0, MIN_COMPRESSED - 1, 2_000, 1]]
)
def test_round_trip_in_any_order(n_rows, sizes):
    sizes = np.array(sizes, np.int64)
    table = np.random.default_rng(0).choice(EDGE_VALUES, (n_rows, sizes.sum()))
    payloads = serialise_table(table, sizes)
    assert [array.tolist() for array in deserialise_table(payloads, n_rows)] == [
        table.tolist(),
        sizes.tolist(),
    ]
    reversed_table = np.hstack(np.split(table, np.cumsum(sizes), axis=1)[::-1])
    assert [array.tolist() for array in deserialise_table(payloads[::-1], n_rows)] == [
        reversed_table.tolist(),
        sizes[::-1].tolist(),
    ]


def test_small_payload_has_one_byte_overhead_and_skips_compression(monkeypatch):
    monkeypatch.delattr(parcels, "compressed")
    table = np.array([[5, 300], [0, 127]], np.uint64)
    assert serialise_table(table, np.array([1, 1])).to_pylist() == [
        b"\x00\x05\x00",
        b"\x00\xac\x02\x7f",
    ]
