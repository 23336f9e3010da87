"""Pack many small records into one binary value (a *parcel*), for shuffles with a record per word of a corpus.

With one row per record, the row overhead would be several times the record size. Parcels are
byte-transposed: the first bytes of all records come first, then all second bytes and so on, so that
shuffle compression removes the bytes that rarely vary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)


def _byte_layout(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each record's first byte and the stride between its bytes."""
    return concat_ranges(sizes_to_offsets(sizes)[:-1] * width, sizes), np.repeat(
        sizes, sizes
    )


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive records into parcels, where ``sizes`` is the record count of each parcel."""
    width = records.dtype.itemsize
    positions, strides = _byte_layout(sizes, width)
    data = np.empty(len(records) * width, np.uint8)
    for byte_plane in np.ascontiguousarray(records).view(np.uint8).reshape(-1, width).T:
        data[positions] = byte_plane
        positions += strides
    return to_binary_array(data, sizes_to_offsets(sizes) * width)


def pack_by_destination(
    records: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and one parcel of records for each."""
    order = np.argsort(destinations, kind="stable")
    starts, sizes = find_runs(destinations[order])
    return destinations[order[starts]].astype(np.int64), pack_records(
        records.take(order), sizes
    )


def unpack_records(parcels: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all parcels and the record count of each parcel."""
    data, offsets = get_binary_buffers(parcels)
    sizes = np.diff(offsets) // dtype.itemsize
    positions, strides = _byte_layout(sizes, dtype.itemsize)
    records = np.empty(len(positions), dtype)
    for byte_plane in records.view(np.uint8).reshape(-1, dtype.itemsize).T:
        byte_plane[:] = data[positions]
        positions += strides
    return records, sizes


def group_round_robin(parcels: DataFrame, num_groups: int) -> GroupedData:
    """Group by ``group``, an integer below ``num_groups``.

    The groups are equal in size, so they are assigned to partitions round-robin rather than by hash.
    """
    shuffle_partitions = int(
        parcels.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed = parcels.withColumn("group", parcels["group"].cast("int"))
    return keyed.repartitionById(
        max(min(num_groups, shuffle_partitions), 1), keyed["group"]
    ).groupBy("group")
