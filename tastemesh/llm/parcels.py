"""Shuffle integer columns as a small number of compressed rows.

Shuffling one row per token would cost about twenty bytes per row plus a JVM round trip. Instead,
all of a batch's entries for one route (destination key) are packed into a binary payload, the
``parcel`` column, at a few bytes per entry. With very many routes the payloads would become tiny,
so entries are then partitioned over several shuffle stages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tastemesh.llm.corpus import Batches, Columns, map_batches
from tastemesh.llm.numbering import is_run_start

PARCELS = "route bigint, parcel binary"

# Approximate number of entries a task unpacks at a time.
CHUNK_ENTRIES = 1 << 19

# Maximum number of payloads a chunk is split into in one shuffle stage.
FAN_OUT = 1024


class ShuffleRouter:
    """Routes entries to ``num_routes`` destinations through one or more shuffle stages."""

    def __init__(self, num_routes: int):
        self._strides = [1]
        while self._strides[0] * FAN_OUT < num_routes:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def send(self, routes: np.ndarray, *columns: np.ndarray) -> Columns:
        """Pack entries into payloads for the first shuffle stage. Called inside a task."""
        return _pack_by_stride(self._strides[0], routes, *columns)

    def relay(self, packed_df: DataFrame) -> DataFrame:
        """Run all shuffle stages except the last, so that each payload holds a single route."""
        for stride in self._strides[1:]:
            packed_df = map_batches(
                rebalance_by_route(packed_df), partial(_repack, stride), PARCELS
            )
        return packed_df


def rebalance_by_route(packed_df: DataFrame) -> DataFrame:
    """Partition and sort payloads by route, allowing Spark to split skewed partitions."""
    return packed_df.hint("rebalance", "route").sortWithinPartitions("route")


def pack_by_route(routes: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack entries into one payload per route, preserving their order within each route."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(routes[order]))
    planes = [_split_byte_planes(column[order]) for column in columns]
    header = bytes([len(planes), *map(len, planes)])
    stacked = np.concatenate(planes)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        header + _compress(compressor, stacked[:, start:end])
        for start, end in pairwise([*starts, len(routes)])
    ]
    return routes[order[starts]], payloads


def unpack_by_route(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield one or more ``(route, columns)`` chunks per route. Input must be sorted by route."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["parcel"], strict=True)
    )
    for route, route_rows in groupby(rows, itemgetter(0)):
        chunk, num_entries = [], 0
        for _, payload in route_rows:
            if num_entries >= CHUNK_ENTRIES:
                yield route, np.concatenate(chunk, axis=1)
                chunk, num_entries = [], 0
            chunk.append(_open(payload.as_py()))
            num_entries += chunk[-1].shape[1]
        yield route, np.concatenate(chunk, axis=1)


def _pack_by_stride(stride: int, routes: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack one payload per ``stride`` routes, adding the route as a column if ``stride`` > 1."""
    return (
        pack_by_route(routes, *columns)
        if stride == 1
        else pack_by_route(routes // stride, routes, *columns)
    )


def _repack(stride: int, batches: Batches) -> Iterator[Columns]:
    return (_pack_by_stride(stride, *chunk) for _, chunk in unpack_by_route(batches))


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into as many byte planes as its maximum needs, least significant first."""
    values = column.astype("<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress each byte plane as a separate block so that it gets its own entropy coding."""
    stream = compressor.compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _open(parcel: bytes) -> np.ndarray:
    widths = list(parcel[1 : 1 + parcel[0]])
    compressed = parcel[1 + parcel[0] :]
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        sum(widths), -1
    )
    value_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for column, column_planes in zip(value_bytes, np.split(planes, np.cumsum(widths))):
        column[:, : len(column_planes)] = column_planes.T
    return value_bytes.view("<i8")[..., 0]
