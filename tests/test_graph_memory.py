"""Tests for per-task memory usage when processing a graph partition."""

import tracemalloc

import numpy as np
import pyarrow as pa

from millrace.operators.graph import components


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def clique(size):
    edges = pa.StructArray.from_arrays(np.triu_indices(size, 1), ["src", "dst"])
    return pa.ListArray.from_arrays([0, len(edges)], edges)[0]


def test_contracting_full_edge_batch_stays_within_memory_limit():
    src = np.arange(components.EDGES_PER_BATCH)
    edges = pa.record_batch(
        {"src": src, "dst": src + 2, "src_priority": src, "dst_priority": src + 2}
    )
    contracted, peak_bytes = measure_peak_memory(
        lambda: components._contract_batch(edges)
    )
    assert (contracted["root"].to_numpy() == contracted["id"].to_numpy() % 2).all()
    assert peak_bytes < 50e6
