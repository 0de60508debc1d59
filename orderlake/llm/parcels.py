"""Serialize small, null-free Arrow tables to compressed binary values for passing between Spark tasks.

Integer columns are byte-shuffled, least significant bytes first, so their nearly constant high bytes compress well.
"""

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import ArrowColumn


def _transpose(table: pa.Table, back: bool = False) -> pa.Table:
    def transpose_bytes(values: np.ndarray) -> np.ndarray:
        shape = (
            (values.itemsize, len(values)) if back else (len(values), values.itemsize)
        )
        return values.view(np.uint8).reshape(shape).T.ravel().view(values.dtype)

    columns = [
        (
            transpose_bytes(column.to_numpy())
            if pa.types.is_integer(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, schema=table.schema)


def serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(_transpose(table))
    return sink.getvalue().to_pybytes()


def opened(value: pa.BinaryScalar) -> pa.Table:
    reader = pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return _transpose(reader.read_all(), back=True)


def deserialize_tables(payloads: ArrowColumn) -> pa.Table:
    """Deserialize and concatenate one or more tables with the same schema."""
    return pa.concat_tables(map(opened, payloads)).combine_chunks()
