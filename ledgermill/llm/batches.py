"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgermill.llm
from ledgermill.llm.arrays import chunk_by_weight, run_offsets
from ledgermill.operators.partitioning import repartition_by_hash

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(ledgermill.llm)

# Intermediate arrays are about 30x the size of the input text and should fit in the CPU cache.
MAX_CHUNK_BYTES = 500_000

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most `MAX_CHUNK_BYTES`. An oversized text gets its own slice."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*row_range)
        for row_range in chunk_by_weight(byte_lengths, MAX_CHUNK_BYTES)
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Apply `func` to each chunk of a DataFrame with a `text` column."""
    schema = ddl_to_arrow_schema(output_ddl)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(list(func(batch[row_slice])), schema=schema)

    return df.mapInArrow(process_chunks, output_ddl)


def make_text_udf(
    func: Callable[..., Columns], output_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF mapping a text column and any extra columns to an `output_ddl` struct."""
    schema = ddl_to_arrow_schema(output_ddl)

    def process_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in iter_text_slices(columns[0])
        )
        batches = [
            pa.record_batch(list(func(*chunk)), schema=schema) for chunk in chunks
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(process_chunks, StructType.fromDDL(output_ddl))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Apply `func` to batches of complete groups. Group sizes must be bounded.

    Unlike `applyInArrow`, this passes thousands of small groups in a single call.
    """
    return map_partition_groups(repartition_by_hash(df, key), key, func, output_ddl)


def map_partition_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Like `map_groups`, but without a shuffle. Each group must already be in one partition."""
    schema = ddl_to_arrow_schema(output_ddl)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield pa.record_batch(
                    list(func(batch[:last_group_start])), schema=schema
                )
        for batch in pending:
            yield pa.record_batch(list(func(batch)), schema=schema)

    return df.sortWithinPartitions(key).mapInArrow(process_groups, output_ddl)


def per_group(
    key: str, func: Callable[[pa.RecordBatch], Columns]
) -> Callable[[pa.RecordBatch], Columns]:
    """Wrap a single-group function for `map_groups`. It must return its columns as lists."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        offsets = run_offsets(batch[key].to_numpy())
        results = [func(batch[start:stop]) for start, stop in pairwise(offsets)]
        return [list(chain(*column)) for column in zip(*results)]

    return process_batch


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))
