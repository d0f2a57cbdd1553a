"""Apply vectorized functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleet_alarms.llm.arrays import segment_offsets, segment_sums
from fleet_alarms.operators.shipping import pickle_by_value

CHUNK_BYTES = 1 << 19

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and Python hold several copies of each.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# A task aggregates its partial counts and flushes them to the shuffle once it has buffered this many.
_MAX_PARTIAL_COUNTS = 1_500_000


def text_column() -> Column:
    """Return the `text` column with invalid UTF-8 converted to replacement characters."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose first column or field is under `CHUNK_BYTES`, excluding its first value."""
    for batch in filter(len, batches):
        values = batch[0].field(0) if pa.types.is_struct(batch[0].type) else batch[0]
        chunk_ids = (
            np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // CHUNK_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to each chunk of `column` and return the `keep` columns followed by its output columns."""
    added_schema = StructType.fromDDL(schema)
    keep_names = [name for name in keep if name.lower() not in added_schema.names]
    passthrough = [
        F.col(f"`{name.replace('`', '``')}`").alias(f"kept_{i}")
        for i, name in enumerate(keep_names)
    ]
    projected = df.select(column, *passthrough)
    output_schema = StructType(projected.schema.fields[1:] + added_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            outputs = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk[0]), types, strict=True)
            ]
            yield pa.record_batch([*chunk.columns[1:], *outputs], names)

    return _map_batches(projected, process_batches, output_schema).toDF(
        *keep_names, *added_schema.names
    )


def sum_over_texts(
    df: DataFrame,
    count: Callable[[pa.RecordBatch], Iterable[dict]],
    key_schema: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum by key the counts that `count` yields for each chunk of `df`, whose first column must be text.

    `key_schema` is the DDL schema of the key columns. Counts are pre-aggregated map-side, so even a hot key
    adds at most one shuffle row for every few million keys.
    """
    schema = StructType.fromDDL(
        ", ".join([key_schema, *(f"{name} long" for name in sum_columns)])
    )
    arrow_schema = to_arrow_schema(schema)
    key_names = schema.names[: -len(sum_columns)]

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(key_names, use_threads=False)
        return (
            groups.aggregate([(name, "sum") for name in sum_columns])
            .rename_columns(arrow_schema.names)
            .to_batches(1 << 16)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for chunk in iter_chunks(batches):
            for columns in count(chunk):
                buffer.append(pa.table(columns, arrow_schema))
                buffered_rows += len(buffer[-1])
                if buffered_rows >= _MAX_PARTIAL_COUNTS:
                    yield from sum_by_key(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield from sum_by_key(buffer)

    partial_sums = _map_batches(df, process_batches, schema)
    return partial_sums.groupBy(*key_names).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Call `mapInArrow`, first lowering the session's Arrow batch size unless it is already configured."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(pickle_by_value(func), schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text (0 for null)."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return tokens.flatten().filter(is_word), segment_sums(
        is_word, tokens.value_lengths().to_numpy()
    )


def join_to_bytes(strings: pa.Array, separator: str) -> bytes:
    """Join all strings with `separator` into a single bytes object."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return pc.binary_join(list_array, separator.encode())[0].as_py()


def sliding_grams(
    symbols: np.ndarray, lengths: np.ndarray, order: int, pad_symbol: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pack each symbol and the preceding `order - 1` into an int64 n-gram, with the last symbol in the lowest bits.

    `symbols` holds concatenated texts of the given lengths, and each text is left-padded with `pad_symbol`.
    Yields bounded windows of n-grams, along with the n-gram count per text in each window.
    """
    bits = 8 * symbols.itemsize
    offsets = segment_offsets(lengths)
    masks = [np.uint64((1 << bits * width) - 1) for width in range(order + 1)]
    padding = np.uint64(sum(pad_symbol << bits * position for position in range(order)))
    stream = np.pad(symbols, (64 // bits - 1, 1)).astype(
        symbols.dtype.newbyteorder(">")
    )
    strided_view = np.ndarray(len(symbols), ">u8", stream, strides=symbols.itemsize)
    for start in range(0, len(symbols), 2 * CHUNK_BYTES):
        ngrams = (
            strided_view[start : start + 2 * CHUNK_BYTES].astype(np.uint64)
            & masks[order]
        )
        for width in range(1, order):
            to_pad = offsets[:-1][lengths >= width] + width - 1 - start
            to_pad = to_pad[(to_pad >= 0) & (to_pad < len(ngrams))]
            ngrams[to_pad] = ngrams[to_pad] & masks[width] | padding & ~masks[width]
        yield ngrams.view(np.int64), np.diff(
            np.clip(offsets, start, start + len(ngrams))
        )
