"""Saved rankings, clustered by position for pagination with a small, constant read cost per page."""

import re
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.saved import SavedTable, Version


class Cursor(NamedTuple):
    """A pagination cursor that points just past position `after` in one version of a ranking."""

    version: int
    after: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a cursor in the format `<version>:<after>`."""
        if not re.fullmatch("[0-9]+:[0-9]+", text):
            raise ValueError(f"{text!r} is no cursor.")
        return cls(*map(int, text.split(":")))

    def __str__(self) -> str:
        return f"{self.version}:{self.after}"

    def moved(self, offset: int) -> Self:
        """Return a cursor shifted by `offset` positions, clamped to the start of the ranking."""
        return self._replace(after=max(self.after + offset, 0))


class RankedTable(SavedTable):
    """A versioned ranking with `shelf_rows` positions per partition and `group_rows` rows per row group.

    The partition path is derived from the position, so other partitions are never listed. Parquet
    statistics then prune the scan to one or two row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        shelf_rows: int = 500_000,
        group_rows: int = 5000,
    ):
        super().__init__(spark, path, schema, "shelf")
        self.shelf_rows = shelf_rows
        self.group_rows = group_rows

    def numbered(self, version_number: int) -> Version:
        """Return the version with the given number, or raise `ValueError` if it does not exist."""
        for version in self.versions:
            if version.number == version_number:
                return version
        raise ValueError(f"{self.path} has no ranking number {version_number}.")

    def read_after(self, cursor: Cursor, limit: int) -> DataFrame:
        """Read up to `limit` rows after the cursor."""
        version_dir = self.folder(self.numbered(cursor.version))
        partition_ids = range(
            cursor.after // self.shelf_rows,
            (cursor.after + limit - 1) // self.shelf_rows + 1,
        )
        partition_dirs = filter(
            self._files.exists,
            (f"{version_dir}/{self.partition}={i}" for i in partition_ids),
        )
        df = self._scan(list(partition_dirs)).filter(
            f"position > {cursor.after} AND position <= {cursor.after + limit}"
        )
        return df.select(self.schema.names)

    def _write(self, df: DataFrame, folder: str) -> None:
        partitioned_df = df.selectExpr(
            *self.schema.names,
            f"(position - 1) DIV {self.shelf_rows} AS {self.partition}",
        )
        writer = partitioned_df.sortWithinPartitions(self.partition, "position").write
        writer.option("parquet.block.row.count.limit", self.group_rows).parquet(
            folder, partitionBy=self.partition
        )
