"""Reduce shuffle size by packing rows into compressed Parquet blobs.

Spark shuffles row by row, using a lightweight codec that only the cluster administrator can change. Shuffled
holdings are therefore several times larger than in Parquet. Here each task serializes rows with the same destination
to Parquet, and Spark shuffles those blobs. The Arrow conversion adds overhead, so this only benefits large writes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Column holding the integer key that determines which rows are packed together.
PACK_KEY_COLUMN = "_lot"

# Each task flushes its buffer at this size, regardless of its total input size.
BUFFER_BYTES = 64 << 20

_BATCH_ROWS = 10_000
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "write_statistics": False,
    "store_schema": False,
}


def pack_rows(df: DataFrame, columns: Sequence[str], pack_key: Column) -> DataFrame:
    """Pack ``columns`` into Parquet blobs by ``pack_key``, a non-null int stored in :data:`PACK_KEY_COLUMN`."""

    def serialize_batches(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffered_batches)
        keys = table[PACK_KEY_COLUMN].to_numpy()
        table = table.drop_columns(PACK_KEY_COLUMN).take(
            np.argsort(keys, kind="stable")
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        blobs = []
        for end, count in zip(counts.cumsum(), counts):
            sink = pa.BufferOutputStream()
            pq.write_table(table.slice(end - count, count), sink, **_PARQUET_OPTIONS)
            blobs.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {PACK_KEY_COLUMN: unique_keys, "_parcel": pa.array(blobs, pa.binary())}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches, buffered_bytes = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= BUFFER_BYTES:
                yield serialize_batches(buffered_batches)
                buffered_batches, buffered_bytes = [], 0
        if buffered_bytes:
            yield serialize_batches(buffered_batches)

    return df.select(*columns, pack_key.cast("int").alias(PACK_KEY_COLUMN)).mapInArrow(
        pack_partition, f"{PACK_KEY_COLUMN} int, _parcel binary"
    )


def unpack_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize Parquet blobs into rows within their current partition, one blob at a time."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["_parcel"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(blob.as_buffer()))
                yield from parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)

    return packed_df.select("_parcel").mapInArrow(unpack_partition, schema)


def repartition_by_task(
    df: DataFrame, columns: Sequence[str], task: Column, tasks: int, *, large: bool
) -> DataFrame:
    """Repartition ``columns`` using ``task`` as the partition ID. If ``large``, shuffle rows as Parquet blobs."""
    if not large:
        return df.repartitionById(tasks, task.cast("int")).select(*columns)
    return unpack_rows(
        pack_rows(df, columns, task).repartitionById(tasks, PACK_KEY_COLUMN),
        df.select(*columns).schema,
    )
