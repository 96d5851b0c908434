"""Sequence packing by concatenating all documents and splitting the token stream into fixed-size windows.

The first pass materializes the ids along with each document's token offset within its partition. The
second takes a prefix sum of the partition totals to convert those local offsets to global offsets.
Splitting at multiples of the window size is then per-row arithmetic, so ids are not shuffled
until full sequences are assembled. Only the last sequence can have padding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from shelfrank.llm.batches import sizes_to_offsets, iter_slices
from shelfrank.llm.tokens import TOKEN_DTYPE, EncodeFn, token_encoder
from shelfrank.session import materialize_as_parquet
from shelfrank.sources.schemas import create_small_dataframe

WINDOW = 4096
END_ID = 2

_BYTES_PER_TOKEN = TOKEN_DTYPE.itemsize
# Packing usually runs last, when executor heaps are at their peak size, so keep worker memory low.
_BYTES_AT_ONCE, _CACHED_WORDS = 2**20, 100_000


def _encode_and_count(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, end: bytes
) -> Iterator[pa.RecordBatch]:
    total_tokens = 0
    for batch in batches:
        metadata = batch.drop_columns("text")
        for texts in iter_slices(batch["text"], _BYTES_AT_ONCE):
            ids = pc.binary_join_element_wise(encode(texts), end, b"")
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // _BYTES_PER_TOKEN
            )
            bounds = total_tokens + sizes_to_offsets(token_counts)
            columns = [*metadata[: len(texts)].columns, ids, token_counts, bounds[:-1]]
            yield pa.record_batch(
                columns, [*metadata.schema.names, "ids", "doc_tokens", "before"]
            )
            metadata = metadata[len(texts) :]
            total_tokens = bounds[-1]


def _build_token_stream(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Return each row's `ids`, token count `doc_tokens`, and start `position` in the global token stream.

    Counts are materialized with their rows, so they stay consistent across task retries. Only one
    total per partition is collected and broadcast.
    """
    spark = docs.sparkSession
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    texts = docs.selectExpr("doc_id", "spark_partition_id() AS part", "string(text)")
    schema = texts.selectExpr(
        "doc_id", "part", "X'' AS ids", "0L AS doc_tokens", "0L AS before"
    ).schema
    encode_and_count = partial(
        _encode_and_count,
        encode=token_encoder(spark, definition, _CACHED_WORDS),
        end=end_bytes,
    )
    encoded_df = materialize_as_parquet(texts.mapInArrow(encode_and_count, schema))
    partition_totals = dict(
        sorted(encoded_df.groupBy("part").sum("doc_tokens").collect())
    )
    partition_offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    offsets_df = create_small_dataframe(
        spark, partition_offsets, StructType.fromDDL("part int, part_start bigint")
    )
    return encoded_df.join(broadcast(offsets_df), "part").selectExpr(
        "*", "part_start + before AS position"
    )


def pack_documents(
    docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Encode each full `text` with the JSON tokenizer `definition`, append `end_id`, and pack into sequences.

    Returns one boundary record per piece: its `doc_id`, `start` in the document, `length`, the full
    document's `doc_tokens`, its `sequence_id`, `offset` in that sequence, and `ids`. A null or empty
    text yields only the end id, and a long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null `doc_id`. Other columns are ignored, and empty input
    returns no pieces. Documents are concatenated in input partition order.
    """
    # Referencing `ids` here makes the generated code load them once per document instead of once per piece.
    sequence_ids_expr = f"sequence(position DIV {window}, (position + length(ids) DIV {_BYTES_PER_TOKEN} - 1) DIV {window})"
    return (
        _build_token_stream(docs, definition, end_id)
        .selectExpr("*", f"explode({sequence_ids_expr}) AS sequence_id")
        .selectExpr("*", f"greatest(sequence_id * {window} - position, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {window} - position, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(position + start) % {window} AS offset",
            f"substring(ids, int(start * {_BYTES_PER_TOKEN} + 1), int(length * {_BYTES_PER_TOKEN})) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `n_tokens`, the ordered piece `boundaries`, and the concatenated `ids`.

    The ids are padded to `window`, unless the token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start, hex(ids) AS digits))) AS pieces"
        ),
    )
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {window})"
    pad_hex = np.array(pad_id, TOKEN_DTYPE).tobytes().hex()
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(pieces, p -> struct(p.offset, p.length, p.doc_id, p.start)) AS boundaries",
        f"rpad(unhex(array_join(pieces.digits, '')), int({padded_length} * {_BYTES_PER_TOKEN}), X'{pad_hex}') AS ids",
    )
