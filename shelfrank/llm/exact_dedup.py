"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of byte[i] * base^i modulo a prime, computed for two bases. A chunk's
hash multiplied by base^(byte offset) is one term of that sum, so the chunks of a large document can
be hashed in separate tasks and then aggregated. Only documents that share a fingerprint are read
again, and each of their chunks is compared with the corresponding chunk of the canonical document.
Hash collisions therefore never affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    positions_within_runs,
    iter_slices,
    sum_segments,
)
from shelfrank.llm.documents import apply_dedup_decisions, select_keyed_texts
from shelfrank.operators.joins import (
    broadcast_if_small,
    num_salt_buckets,
    with_group_totals,
)
from shelfrank.session import checkpoint_reliably

CHUNK_BYTES = 64 * 2**10
PRIME = 2**31 - 1
BASES = (742_938_285, 950_706_376)

# A block's sum of bytes times powers stays below 2^53, so a floating-point matrix product is exact.
_BLOCK_BYTES = 256
_COPIES_PER_SALT = 32
_FINGERPRINT_COLUMNS = ["n_bytes", "hash_0", "hash_1"]


def _modular_powers(exponents: np.ndarray, modulus: int) -> np.ndarray:
    """Raise both bases to each exponent, modulo `modulus`."""
    unique_exponents, inverse_indices = np.unique(exponents, return_inverse=True)
    powers = [
        [pow(base, exponent, modulus) for base in BASES]
        for exponent in unique_exponents.tolist()
    ]
    return np.array(powers, np.int64).reshape(-1, len(BASES))[inverse_indices]


def hash_chunks(chunks: list[bytes], modulus: int = PRIME) -> np.ndarray:
    """Return the two polynomial hashes of each chunk."""
    block_counts = np.array(
        [-(-len(chunk) // _BLOCK_BYTES) for chunk in chunks], np.int64
    )
    padded = b"".join(
        chunk.ljust(count * _BLOCK_BYTES, b"\0")
        for chunk, count in zip(chunks, block_counts.tolist())
    )
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).astype(float)
    hashes = (
        matrix @ _modular_powers(np.arange(_BLOCK_BYTES), modulus).astype(float)
    ).astype(np.int64) % modulus
    shifted = (
        hashes
        * _modular_powers(positions_within_runs(block_counts) * _BLOCK_BYTES, modulus)
        % modulus
    )
    return sum_segments(shifted, sizes_to_offsets(block_counts)) % modulus


def _compute_shifted_hashes(
    batches: Iterator[pa.RecordBatch], modulus: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [
                hash_chunks(chunks.to_pylist(), modulus)
                for chunks in iter_slices(batch["chunk"])
            ]
        )
        terms = hashes * _modular_powers(batch["start"].to_numpy(), modulus) % modulus
        terms_0, terms_1 = map(pa.array, terms.T)
        yield batch.drop_columns("chunk").append_column(
            "term_0", terms_0
        ).append_column("term_1", terms_1)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        chunk_counts = np.maximum(-(-np.diff(offsets) // chunk_bytes), 1)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = positions_within_runs(chunk_counts) * chunk_bytes
        chunks = split_bytes(data, np.append(offsets[row_indices] + starts, len(data)))
        metadata = batch.drop_columns("text").take(row_indices)
        yield metadata.append_column("start", pa.array(starts)).append_column(
            "chunk", chunks
        )


def _as_single_chunk(texts_df: DataFrame) -> DataFrame:
    return texts_df.selectExpr(
        "* EXCEPT (text)", "0L AS start", "binary(text) AS chunk"
    )


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split `text` into one row per `chunk` with its `start` offset. An empty text produces one chunk.

    Splitting with `explode` and `substring` would copy the whole text once per chunk.
    """
    return texts_df.mapInArrow(
        partial(_chunk_batches, chunk_bytes=chunk_bytes),
        _as_single_chunk(texts_df).schema,
    )


def compute_fingerprints(
    docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME
) -> DataFrame:
    """Return `doc`, `n_rows`, `n_bytes`, `hash_0` and `hash_1` per document, independent of `chunk_bytes`."""
    texts_df = select_keyed_texts(docs_df).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    single_chunk_df = _as_single_chunk(texts_df.filter(f"n_bytes <= {chunk_bytes}"))
    multi_chunk_df = _split_into_chunks(
        texts_df.filter(f"n_bytes > {chunk_bytes}"), chunk_bytes
    ).repartition("doc", "start")
    schema = single_chunk_df.selectExpr(
        "* EXCEPT (chunk)", "0L AS term_0", "0L AS term_1"
    ).schema
    hash_exprs = (
        f"sum(term_{index}) % {modulus} AS hash_{index}" for index in range(len(BASES))
    )
    return (
        single_chunk_df.union(multi_chunk_df)
        .mapInArrow(partial(_compute_shifted_hashes, modulus=modulus), schema)
        .groupBy(*schema.names)
        .count()
        .groupBy("doc", "n_bytes")
        .agg(*to_columns("max(count) AS n_rows", *hash_exprs))
    )


def _find_hash_collisions(
    texts_df: DataFrame, groups_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return documents that share a fingerprint with their canonical document (`leader`) but differ in content.

    Large groups are salted (the `lane` column) to avoid skew. The canonical chunks are replicated for
    each salt, and the other members' chunks form the streamed side of the sort-merge join.
    """
    num_salts_expr = f"least(ceil(group_size / {_COPIES_PER_SALT}), {num_salt_buckets(groups_df)}) AS lanes"
    candidates_df = broadcast_if_small(
        groups_df.filter("group_size > 1").selectExpr("doc", "leader", num_salts_expr)
    )
    candidate_texts_df = texts_df.join(candidates_df, "doc")
    canonical_chunks_df = _split_into_chunks(
        candidate_texts_df.filter("doc = leader"), chunk_bytes
    ).selectExpr(
        "leader",
        "start",
        "explode(sequence(0, lanes - 1)) AS lane",
        "chunk AS expected",
    )
    member_chunks_df = _split_into_chunks(
        candidate_texts_df.filter("doc <> leader"), chunk_bytes
    ).selectExpr("*", "pmod(xxhash64(doc), lanes) AS lane")
    joined_df = member_chunks_df.join(
        canonical_chunks_df.hint("merge"), ["leader", "start", "lane"]
    )
    return joined_df.filter("chunk <> expected").select("doc").distinct()


def find_exact_duplicates(
    docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id` (the canonical id for its text), `group_size` and `kept`.

    Only identical texts are duplicates. Null text is treated as empty, and the largest id is kept.
    Duplicate rows count as one document, with the row count in `n_rows`. Documents are keyed by `doc`,
    so null ids sort first and different texts with the same id are treated separately. Other columns
    are ignored, and empty input returns no rows. Hash collisions are split out and regrouped.
    """
    texts_df = select_keyed_texts(docs_df)
    unverified_df = checkpoint_reliably(
        compute_fingerprints(docs_df, chunk_bytes, modulus)
    )
    verified_dfs = []
    while True:
        aggregations = ["max(doc) AS leader", "count(*) AS group_size"]
        groups_df = checkpoint_reliably(
            with_group_totals(unverified_df, _FINGERPRINT_COLUMNS, "doc", aggregations)
        )
        collisions_df = checkpoint_reliably(
            _find_hash_collisions(texts_df, groups_df, chunk_bytes)
        )
        if collisions_df.isEmpty():
            break
        verified_dfs.append(
            groups_df.join(collisions_df, "doc", "left_anti").drop("group_size")
        )
        unverified_df = checkpoint_reliably(
            unverified_df.join(collisions_df, "doc", "left_semi")
        )
    recounted_dfs = (
        with_group_totals(df, ["leader"], "doc", ["count(*) AS group_size"])
        for df in verified_dfs
    )
    return reduce(DataFrame.unionByName, recounted_dfs, groups_df).selectExpr(
        "doc.doc_id",
        "leader.doc_id AS keep_id",
        "group_size",
        "doc = leader AS kept",
        "n_rows",
        "doc",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id and preserving all columns."""
    return apply_dedup_decisions(docs_df, find_exact_duplicates(docs_df))
