"""Cross-tokenizer alignment: match tokens of two tokenizers that overlap in bytes, and count each pairing.

`align` encodes and aligns each text without a shuffle. `count_links` aggregates the links of a corpus by
token id pair, producing the table used to map embeddings or logits from one vocabulary to the other.
`with_link_support` scores each text's links against that table.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import (
    iter_aligned_slices,
    split_bytes,
    flat_bytes,
    joined,
    sliced_udf,
    sum_segments,
)
from shelfrank.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    compute_alignment_path,
    get_link_token_indices,
)
from shelfrank.llm.frequent import estimate_count_threshold
from shelfrank.llm.tokenizations import Tokenization
from shelfrank.llm.tokens import TOKEN_DTYPE
from shelfrank.operators.joins import salted_join
from shelfrank.session import materialize_as_parquet

MAX_BROADCAST_PAIRS = 2_000_000

_TOKEN_COLUMNS = ("a_ids", "b_ids", "path")
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = ", ".join(
    [
        *(f"{name} binary" for name in _TOKEN_COLUMNS),
        *(f"{name} bigint" for name in _SIZE_COLUMNS),
    ]
)
_BATCH_BYTES = 2**20
_PAIR_KEY_EXPR = "shiftleft(a_id, 32) + b_id AS pair"


def _encode_texts(
    texts: pa.Array, tokenization: Tokenization
) -> tuple[pa.Array, pa.Array]:
    """Return each text's token ids and whether they decode back to the same bytes."""
    ids = tokenization.encode(texts)
    data, offsets = flat_bytes(ids)
    decoded = joined(
        tokenization.token_bytes.value.take(data.view(TOKEN_DTYPE)),
        offsets // TOKEN_DTYPE.itemsize,
    )
    return ids, pc.equal(decoded, texts)


def _compute_token_ends(
    ids: pa.Array, tokenization: Tokenization
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's end byte offset in the concatenated texts, and the per-text token offsets."""
    data, offsets = flat_bytes(ids)
    sizes = pc.binary_length(tokenization.token_bytes.value).to_numpy()
    return sizes.take(data.view(TOKEN_DTYPE)).cumsum(), offsets // TOKEN_DTYPE.itemsize


def _align_batch(texts: pa.Array, a: Tokenization, b: Tokenization) -> pa.Array:
    texts = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
    )
    (a_ids, a_lossless), (b_ids, b_lossless) = _encode_texts(
        prefixed, a
    ), _encode_texts(prefixed, b)
    a_ids, b_ids = (
        pc.if_else(pc.and_(a_lossless, b_lossless), ids, b"") for ids in (a_ids, b_ids)
    )
    (a_ends, a_offsets), (b_ends, b_offsets) = _compute_token_ends(
        a_ids, a
    ), _compute_token_ends(b_ids, b)
    # Every text ends on a token boundary in both tokenizers, so one path for the batch can be split per text.
    path = compute_alignment_path(a_ends, b_ends)
    link_offsets = np.append(-1, np.flatnonzero(path != B_ENDS))[a_offsets] + 1
    n_a, n_b, n_links = map(np.diff, (a_offsets, b_offsets, link_offsets))
    sizes = map(pa.array, (n_a, n_b, n_a + n_b - n_links, n_links))
    return pa.StructArray.from_arrays(
        [a_ids, b_ids, split_bytes(path, link_offsets), *sizes],
        [*_TOKEN_COLUMNS, *_SIZE_COLUMNS],
    )


def align(docs: DataFrame, a: Tokenization, b: Tokenization) -> DataFrame:
    """Return each row's `doc_id`, the `a_ids` and `b_ids` of its space-prefixed text, and their alignment `path`.

    The path has one byte per link; see `shelfrank.llm.diagonals`. `n_a`, `n_b`, `n_groups` and `n_links`
    count tokens, groups and links. A text has no tokens if it is null, empty, or does not round-trip byte
    for byte through both tokenizers. Texts are never truncated. Each input row produces one output row,
    including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    aligned = sliced_udf(
        partial(_align_batch, a=a, b=b), _ALIGNMENT_SCHEMA, _BATCH_BYTES
    )(col("text").cast("string"))
    return docs.select("doc_id", aligned.alias("aligned")).select("doc_id", "aligned.*")


def format_groups(a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array) -> pa.Array:
    """Format each row's groups as binary `a1,a2|b1;a3|b2,b3`, empty if it has no tokens. Runs on executors."""
    (a, a_offsets), (b, b_offsets), (path, _) = map(flat_bytes, (a_ids, b_ids, paths))
    a_last, b_last = (
        np.flatnonzero(path[path != other_side] == BOTH_END)
        for other_side in (B_ENDS, A_ENDS)
    )
    sizes = np.column_stack(
        [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
    ).ravel()
    from_a = np.repeat(np.tile([True, False], len(a_last)), sizes)
    ids = np.empty(len(from_a), TOKEN_DTYPE)
    ids[from_a], ids[~from_a] = a.view(TOKEN_DTYPE), b.view(TOKEN_DTYPE)

    separators = [",", "|", ";", ""]
    offsets = (a_offsets + b_offsets) // TOKEN_DTYPE.itemsize
    sep_indices = np.zeros(len(ids), np.int32)
    side_ends = sizes.cumsum() - 1
    sep_indices[side_ends[::2]], sep_indices[side_ends[1::2]] = separators.index(
        "|"
    ), separators.index(";")
    sep_indices[offsets[offsets > 0] - 1] = separators.index("")
    dict_encoded = pa.array(ids).dictionary_encode()
    id_strings = dict_encoded.dictionary.cast(pa.string())
    formatted_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, sep, "") for sep in separators]
    )
    return joined(
        formatted_ids.take(
            sep_indices * len(id_strings) + dict_encoded.indices.to_numpy()
        ),
        offsets,
    )


def apply_alignment_udf(
    func: Callable[[pa.Array, pa.Array, pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to the `a_ids`, `b_ids` and `path` columns of aligned rows."""

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield from starmap(
                func, iter_aligned_slices(*columns, slice_bytes=_BATCH_BYTES)
            )

    return arrow_udf(process_batches, return_type).asNondeterministic()(*_TOKEN_COLUMNS)


def _pack_link_pairs(
    a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return each link's two token ids packed into an int64, and the per-row link offsets."""
    path, offsets = flat_bytes(paths)
    pairs = (
        flat_bytes(a_ids)[0]
        .view(TOKEN_DTYPE)[get_link_token_indices(path, A_ENDS)]
        .astype(np.int64)
        << 32
    )
    pairs |= flat_bytes(b_ids)[0].view(TOKEN_DTYPE)[
        get_link_token_indices(path, B_ENDS)
    ]
    return pa.array(pairs), offsets


def _count_pairs_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            _pack_link_pairs(*batch.columns)[0].value_counts().flatten(),
            ["pair", "count"],
        )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link `count` per (`a_id`, `b_id`), with `is_best` marking the most frequent pairs of each `b_id`.

    Counts are pre-aggregated per batch and task before the shuffle. Each `b_id` has at most one row per `a_id`.
    """
    return (
        aligned_df.select(*_TOKEN_COLUMNS)
        .mapInArrow(_count_pairs_per_batch, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(expr("sum(count) AS count"))
        .selectExpr(
            "shiftright(pair, 32) AS a_id", f"pair & {2**32 - 1} AS b_id", "count"
        )
        .selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")
    )


def _lookup_link_support(
    a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array, frequent: Broadcast
) -> pa.Array:
    pairs, offsets = _pack_link_pairs(a_ids, b_ids, paths)
    dict_encoded, (lookup_keys, counts, is_best) = (
        pairs.dictionary_encode(),
        frequent.value,
    )
    distinct_pairs = dict_encoded.dictionary.to_numpy()
    indices = np.searchsorted(lookup_keys, distinct_pairs)
    indices = np.where(
        lookup_keys[indices] == distinct_pairs, indices, len(lookup_keys) - 1
    )[dict_encoded.indices.to_numpy()]
    rare_indices = np.flatnonzero(indices == len(lookup_keys) - 1)
    columns = {
        "n_best": pa.array(sum_segments(is_best[indices].astype(np.int64), offsets)),
        "count_sum": pa.array(sum_segments(counts[indices], offsets)),
        "rare_pairs": pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets).astype(np.int32),
            pairs.take(rare_indices),
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


def _build_lookup_arrays(frequent: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the sorted pair keys, counts and `is_best` flags, with a trailing sentinel for unmatched pairs."""
    columns = frequent.toArrow().sort_by("pair").columns
    return tuple(
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(columns, (2**63 - 1, 0, False))
    )


def with_link_support(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    *extra_cols: Column,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return `doc_id`, the size columns, `n_best`, `count_sum` and `extra_cols` for each aligned row.

    `counts_df` is the materialized output of `count_links`. `n_best` counts the row's links marked `is_best`,
    including ties, and `count_sum` sums the counts of all its links. Pairs missing from `counts_df` add 0.
    Up to `broadcast_pairs` frequent pairs are broadcast and the rest are joined; the limit does not affect results.
    """
    pairs_df = counts_df.selectExpr(_PAIR_KEY_EXPR, "count", "is_best")
    min_count = estimate_count_threshold(counts_df, broadcast_pairs)
    frequent = aligned_df.sparkSession.sparkContext.broadcast(
        _build_lookup_arrays(pairs_df.filter(f"count >= {min_count}"))
    )
    return_type = "n_best bigint, count_sum bigint, rare_pairs array<bigint>"
    support = apply_alignment_udf(
        partial(_lookup_link_support, frequent=frequent), return_type
    ).alias("support")
    nested_df = aligned_df.select("doc_id", *_SIZE_COLUMNS, support, *extra_cols)
    support_df = nested_df.select(
        *("support.*" if name == "support" else name for name in nested_df.columns)
    )
    if min_count == 1:
        return support_df.drop("rare_pairs")
    support_df = materialize_as_parquet(
        support_df.selectExpr("*", "monotonically_increasing_id() AS row")
    )
    rare_links_df = support_df.selectExpr("row", "explode(rare_pairs) AS pair")
    rare_support_df = (
        salted_join(
            rare_links_df, pairs_df.filter(f"count < {min_count}"), "pair", "row"
        )
        .groupBy("row")
        .agg(
            *to_columns(
                "count_if(is_best) AS rare_n_best", "sum(count) AS rare_count_sum"
            )
        )
    )
    totals = {
        name: expr(f"{name} + coalesce(rare_{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return (
        support_df.join(rare_support_df, "row", "left")
        .withColumns(totals)
        .drop("rare_pairs", *rare_support_df.columns)
    )
