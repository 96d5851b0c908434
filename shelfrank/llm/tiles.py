"""Pairwise comparison of rows within a bucket, in bounded-size tiles so no task holds an entire large bucket."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.llm.batches import find_run_starts

TILE_ROWS = 1024

_TILE_KEY = ["bucket", "low", "high"]
_ROWS_PER_BATCH = 20_000

CompareFn = Callable[[pa.RecordBatch, slice, slice], tuple[np.ndarray, ...]]


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        starts = find_run_starts(
            *(rows[name].to_numpy() for name in _TILE_KEY)
        ).tolist()
        yield from (
            rows.slice(start, end - start) for start, end in zip(starts, starts[1:])
        )
        pending_tile = rows.slice(starts[-1])
    if pending_tile is not None:
        yield pending_tile


def _iter_tile_comparisons(
    batches: Iterator[pa.RecordBatch], compare: CompareFn
) -> Iterator[tuple[np.ndarray, ...]]:
    for tile in _iter_complete_tiles(batches):
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        if low == high and len(tile) > 1:
            yield compare(tile, slice(0, len(tile)), slice(0, len(tile)))
        elif (
            0
            < (split := int(np.searchsorted(tile["block"].to_numpy(), high)))
            < len(tile)
        ):
            yield compare(tile, slice(0, split), slice(split, len(tile)))


def compare_in_tiles(
    members: DataFrame, compare: CompareFn, output_ddl: str
) -> DataFrame:
    """Compare each `block` in a `bucket` with blocks 0 to `partners` - 1, including itself.

    `compare` receives a tile's rows and the slices of its two blocks, which are identical when a
    block is compared with itself. It returns one array per column in `output_ddl`.
    """
    schema = StructType.fromDDL(output_ddl)

    def to_record_batch(results: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], schema.names
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for columns in _iter_tile_comparisons(batches, compare):
            results.append(columns)
            if (size := size + len(columns[0]) + 1) >= _ROWS_PER_BATCH:
                yield to_record_batch(results)
                results, size = [], 0
        if results:
            yield to_record_batch(results)

    return (
        members.selectExpr(
            "* EXCEPT (partners)", "explode(sequence(0, partners - 1)) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(compare_partition, schema)
    )
