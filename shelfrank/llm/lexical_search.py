"""Ranked lexical search that scans documents with an Aho-Corasick automaton instead of building a document index.

The automaton contains every term in a block of query items, wrapped in separators so that only whole terms
match. Each match maps to the items containing that term. The first scan computes corpus statistics.
The second scores every document against every item, and only each partition's top-k results are shuffled.

BM25 scores use integer arithmetic, so they are independent of summation order. Given N documents with L terms
in total, a term with document frequency df has weight w = floor(1000 ln((2N + 2) / (2 df + 1))). Each of its
occurrences in an item adds w * (10^9 tf div (1000 tf + k m)) to a document's score, where
m = 100 - b + (b n N div L) for a document of n terms.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from shelfrank.llm.batches import (
    sizes_to_offsets,
    flat_bytes,
    positions_within_runs,
    find_run_starts,
    iter_slices,
)
from shelfrank.llm.shipping import PickleByValue
from shelfrank.operators.ordering import top_n
from shelfrank.session import limit_batch_bytes, materialize_as_parquet
from shelfrank.sources.schemas import INT, LONG, schema, create_small_dataframe

BLOCK_BYTES = 2 * 2**20

_RESULT_SCHEMA = schema(item_id=LONG, rank=INT, doc_id=LONG, score=LONG)
_CELLS_AT_ONCE = 2**20
_TERM_SEPARATOR = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to the term separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _TERM_SEPARATOR
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: `saturation` is k1 in tenths, and `length_effect` is b in hundredths."""

    saturation: int = 8
    length_effect: int = 75


class _TermMatches(NamedTuple):
    """Text `lengths` in terms, plus the frequency of each matched (text, query term) pair, sorted by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


class _ItemBlock:
    """Term automaton for a block of items. `users[bounds[t] : bounds[t + 1]]` is term t's posting list of items."""

    def __init__(self, items: Sequence[Row]):
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        vocabulary: dict[bytes, int] = {}
        postings = sorted(
            (vocabulary.setdefault(term, len(vocabulary)), item_index, frequency)
            for item_index, item in enumerate(items)
            for term, frequency in Counter(
                bytes(item.content).translate(_NORMALIZATION_TABLE).split()
            ).items()
        )
        term_ids, self.users, self.repeats = np.array(postings, np.int64).T.copy()
        self.terms = len(vocabulary)
        self.bounds = sizes_to_offsets(np.bincount(term_ids))
        # Latin-1 decodes each UTF-8 byte to one character, so match positions are byte offsets.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, term_id in vocabulary.items():
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> _TermMatches:
        """Concatenate `texts` with a separator around each and find all term matches in one pass."""
        data, offsets = flat_bytes(texts)
        delimited = (
            np.insert(data, offsets, _TERM_SEPARATOR)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        separator_offsets = offsets + np.arange(len(offsets))
        in_term = np.frombuffer(delimited, np.uint8) != _TERM_SEPARATOR
        lengths = np.diff(
            np.searchsorted(
                np.flatnonzero(in_term[1:] > in_term[:-1]), separator_offsets
            )
        )
        matches = chain.from_iterable(self._automaton.iter(delimited.decode("latin-1")))
        match_ends, term_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(match_ends, separator_offsets, "right")),
        )
        flat_indices, frequencies = np.unique(
            text_indices * self.terms + term_ids, return_counts=True
        )
        return _TermMatches(lengths, *np.divmod(flat_indices, self.terms), frequencies)


class _CorpusStats(NamedTuple):
    """The number of `documents` with terms, their total number of `terms`, and a block's IDF `weights`."""

    documents: int
    terms: int
    weights: np.ndarray


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[_ItemBlock]:
    """Yield blocks of distinct items that have terms. A block exceeds `block_bytes` of text by at most one item."""
    valid_df = items_df.filter(r"text RLIKE r'[0-9A-Za-z]|[^\x00-\x7F]'")
    block, size = [], 0
    for item in (
        valid_df.selectExpr("bigint(item_id)", "binary(text) AS content")
        .distinct()
        .toLocalIterator()
    ):
        block.append(item)
        if (size := size + len(item.content)) >= block_bytes:
            yield _ItemBlock(block)
            block, size = [], 0
    if block:
        yield _ItemBlock(block)


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies, one `slot` per term. The last two slots hold the document and term totals."""
    counts = np.zeros(block.value.terms + 2, np.int64)
    for batch in batches:
        for matches in map(block.value.scan, iter_slices(batch["text"])):
            counts += np.bincount(matches.terms, minlength=len(counts))
            counts[-2:] += np.count_nonzero(matches.lengths), matches.lengths.sum()
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], ["slot", "count"]
    )


def _compute_corpus_stats(texts_df: DataFrame, block: Broadcast) -> _CorpusStats:
    partition_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_partition_terms, block=block), "slot bigint, count bigint"
    )
    slots, sums = partition_counts_df.groupBy("slot").sum("count").toArrow().columns
    counts = np.zeros(block.value.terms + 2, np.int64)
    counts[slots.to_numpy()] = sums.to_numpy()
    *doc_frequencies, num_docs, num_terms = counts.tolist()
    idf_weights = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * count + 1)))
        for count in doc_frequencies
    ]
    return _CorpusStats(num_docs, num_terms, np.array(idf_weights, np.int64))


def _compute_bm25_scores(
    matches: _TermMatches,
    block: _ItemBlock,
    corpus: _CorpusStats,
    weighting: BM25Params,
) -> Iterator[np.ndarray]:
    """Yield BM25 scores in text order, as bounded-size matrices with one row per text and one column per item."""
    length_effect = weighting.length_effect
    num_items = len(block.item_ids)
    # Use Python integers because document length times document count can overflow 64 bits.
    length_norms = (
        100
        - length_effect
        + matches.lengths.astype(object)
        * length_effect
        * corpus.documents
        // corpus.terms
    ).astype(np.int64)
    denominators = (
        1000 * matches.frequencies + weighting.saturation * length_norms[matches.texts]
    )
    term_scores = corpus.weights[matches.terms] * (
        10**9 * matches.frequencies // denominators
    )
    posting_starts = block.bounds[matches.terms]
    fan_out = block.bounds[matches.terms + 1] - posting_starts
    match_offsets = np.searchsorted(matches.texts, np.arange(len(length_norms) + 1))
    cumulative_cost = sizes_to_offsets(fan_out)[
        match_offsets[:-1]
    ] + num_items * np.arange(len(length_norms))
    boundaries = [
        *find_run_starts(cumulative_cost // _CELLS_AT_ONCE),
        len(length_norms),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        match_slice = slice(match_offsets[start], match_offsets[end])
        posting_indices = np.repeat(
            posting_starts[match_slice], fan_out[match_slice]
        ) + positions_within_runs(fan_out[match_slice])
        flat_indices = (
            np.repeat(
                (matches.texts[match_slice] - start) * num_items, fan_out[match_slice]
            )
            + block.users[posting_indices]
        )
        scores = np.zeros((end - start) * num_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores[match_slice], fan_out[match_slice])
            * block.repeats[posting_indices],
        )
        yield scores.reshape(-1, num_items)


class _TopKAccumulator:
    """Tracks the top `depth` documents seen so far for each item."""

    def __init__(self, num_items: int, depth: int):
        self._depth = depth
        self._least = np.ones(num_items, np.int64)
        self.rows = pa.record_batch(
            [pa.array([], pa.int64())] * 3, ["item", "doc_id", "score"]
        )

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Merge documents into the running top-k. `scores` has one row per document."""
        doc_indices, item_indices = np.nonzero(scores >= self._least)
        candidates = pa.record_batch(
            [
                item_indices,
                doc_ids.take(doc_indices),
                scores[doc_indices, item_indices],
            ],
            self.rows.schema,
        )
        rows = pa.concat_batches([self.rows, candidates])
        ids = rows["doc_id"]
        sort_keys = (
            ids.fill_null(0),
            ids.is_valid(),
            pc.negate(rows["score"]),
            rows["item"],
        )
        rows = rows.take(
            np.lexsort([key.to_numpy(zero_copy_only=False) for key in sort_keys])
        )
        ranks = positions_within_runs(np.bincount(rows["item"].to_numpy()))
        self.rows, cutoff_rows = rows.filter(ranks < self._depth), rows.filter(
            ranks == self._depth - 1
        )
        self._least[cutoff_rows["item"].to_numpy()] = cutoff_rows["score"].to_numpy()


def _get_partition_top_k(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    corpus: Broadcast,
    weighting: BM25Params,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    top_k = _TopKAccumulator(len(block.value.item_ids), depth)
    for batch in batches:
        offset = 0
        for matches in map(block.value.scan, iter_slices(batch["text"])):
            for scores in _compute_bm25_scores(
                matches, block.value, corpus.value, weighting
            ):
                top_k.offer(batch["doc_id"].slice(offset, len(scores)), scores)
                offset += len(scores)
    yield top_k.rows.append_column(
        "item_id", block.value.item_ids.take(top_k.rows["item"])
    )


def _search_block(
    texts_df: DataFrame, item_block: _ItemBlock, weighting: BM25Params, depth: int
) -> Iterator[DataFrame]:
    """Yield one block's materialized results if the corpus has any terms, then destroy its broadcast variables."""
    sc = texts_df.sparkSession.sparkContext
    block = sc.broadcast(PickleByValue(item_block))
    corpus = sc.broadcast(PickleByValue(_compute_corpus_stats(texts_df, block)))
    if corpus.value.terms:
        search_partition = partial(
            _get_partition_top_k,
            block=block,
            corpus=corpus,
            weighting=weighting,
            depth=depth,
        )
        candidates_df = texts_df.mapInArrow(
            search_partition, "item bigint, doc_id bigint, score bigint, item_id bigint"
        )
        yield materialize_as_parquet(
            top_n(candidates_df, ["item"], ["-score", "doc_id"], depth, "rank").select(
                _RESULT_SCHEMA.names
            )
        )
    block.destroy()
    corpus.destroy()


def search(
    docs_df: DataFrame,
    items_df: DataFrame,
    depth: int = 10,
    weighting: BM25Params = BM25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `depth` documents per query item (`item_id`, `text`) as `item_id`, `rank`, `doc_id` and `score`.

    Texts are tokenized without truncation into maximal runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Null and empty texts have no terms: such documents are excluded from statistics and
    results, and such items match nothing. Only positive scores are ranked, with ties broken by ascending id,
    nulls first. Every row of `docs_df` counts as a document, including duplicates. Items are deduplicated, but
    different texts with the same item id are ranked separately. Other columns are ignored, and either input
    may be empty.

    `block_bytes` limits the broadcast size and does not affect results. Each item block requires two corpus scans.
    """
    if depth < 1:
        raise ValueError(f"A ranking cannot have {depth} places.")
    spark = docs_df.sparkSession
    texts_df = docs_df.selectExpr("bigint(doc_id)", "string(text)")
    limit_batch_bytes(spark)
    result_dfs = (
        df
        for block in _iter_item_blocks(items_df, block_bytes)
        for df in _search_block(texts_df, block, weighting, depth)
    )
    return reduce(
        DataFrame.union, result_dfs, create_small_dataframe(spark, [], _RESULT_SCHEMA)
    )
