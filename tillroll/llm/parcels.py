"""Batch small integer records into packed messages for a Spark shuffle.

The corpus produces at least one record per word. With one row per record, row headers would
dominate both run time and shuffle size. A message is a single row holding all records from one
block to one ``address``, and is received with ``groupBy("address")``. Fields use frame-of-reference
encoding: deltas from the minimum value, stored in the narrowest integer type that fits.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from tillroll.llm.arrays import find_runs

_SLICE_VALUES = 8192
_TASKS_PER_SUM = 1024


def schema(*fields: str) -> str:
    """Return the Spark schema for messages with the given fields."""
    columns = "".join(f", {name} binary, {name}_base long" for name in fields)
    return f"address long, sender long, records long{columns}"


def pack_messages(
    addresses: np.ndarray, sender: int = 0, **fields: np.ndarray
) -> pa.Table:
    """Pack records into one message per address, preserving their order within each message."""
    if np.any(addresses[1:] < addresses[:-1]):
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order]
        fields = {name: values[order] for name, values in fields.items()}
    starts, record_counts = find_runs(addresses)
    columns = {
        "address": addresses[starts].astype(np.int64),
        "sender": np.full(len(starts), sender, np.int64),
        "records": record_counts,
    }
    for name, values in fields.items():
        values = values.astype(np.int64, copy=False)
        base = values.min() if len(values) else 0
        deltas = (values - base).view(np.uint64)
        encoded = deltas.astype(np.min_scalar_type(deltas.max(initial=0)), copy=False)
        byte_offsets = (np.append(starts, len(values)) * encoded.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        columns[f"{name}_base"] = np.full(len(starts), base, np.int64)
    return pa.table(columns)


def unpack_field(messages: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    """Decode one field of all records in the messages as signed or unsigned 64-bit integers."""
    record_counts = messages["records"].to_numpy()
    values = np.repeat(messages[f"{name}_base"].to_numpy(), record_counts).view(
        np.uint64
    )
    byte_widths = pc.binary_length(messages[name]).to_numpy() // record_counts
    for width in set(byte_widths.tolist()):
        has_width = byte_widths == width
        payload = b"".join(messages[name].filter(has_width).to_numpy())
        selector = (
            slice(None) if has_width.all() else np.repeat(has_width, record_counts)
        )
        values[selector] += np.frombuffer(payload, f"u{width}")
    return values.view(dtype)


def pack_replies(requests: pa.Table, **fields: np.ndarray) -> pa.Table:
    """Pack one response per request record into messages addressed to the original senders."""
    senders = np.repeat(requests["sender"].to_numpy(), requests["records"].to_numpy())
    return pack_messages(
        senders, requests["address"][0].as_py() if len(requests) else 0, **fields
    )


def sum_over_tasks(
    df: DataFrame,
    compute_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``compute_arrays`` yields for each partition.

    Partial sums are sliced and merged in a two-level tree aggregation, so the driver collects only
    one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in compute_arrays(batches):
            total += array
        starts = range(0, total.size, _SLICE_VALUES)
        if total.any():
            values = [
                total.ravel()[start : start + _SLICE_VALUES].tobytes()
                for start in starts
            ]
            yield pa.record_batch({"start": starts, "values": values})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer()) for partial in partials["values"]
        )
        return pa.table({"start": partials["start"][:1], "values": [total.tobytes()]})

    slice_schema = "start long, values binary"
    partials_df = df.mapInArrow(sum_partition, slice_schema)
    partials_df = partials_df.withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_SUM)
    )
    partials_df = partials_df.groupBy("start", "tasks").applyInArrow(
        merge_partial_sums, slice_schema
    )
    result = np.zeros(shape)
    for start, values in (
        partials_df.groupBy("start")
        .applyInArrow(merge_partial_sums, slice_schema)
        .collect()
    ):
        result.ravel()[start : start + _SLICE_VALUES] = np.frombuffer(values)
    return result
