"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new Parquet directory, `<table>/version=<n>`, and is committed only once its marker
`<table>/_commits/<n>-<UTC time>-<label>` exists. Nothing is overwritten or deleted, so readers
never see partial writes and superseded versions remain as timestamped backups. The label identifies
what was written, which lets a restarted job skip completed work. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfrank.sources.files import Files
from shelfrank.sources.schemas import INT, create_small_dataframe


class Version(NamedTuple):
    """Metadata for one committed write."""

    number: int
    saved_at: str
    label: str


class SavedTable:
    """A table in which each version is a full snapshot. The subclasses below also require a `schema`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._files = Files(spark, path)

    @cached_property
    def versions(self) -> list[Version]:
        """The committed versions, oldest first."""
        markers = (
            name.split("-", 2) for name in self._files.names(f"{self.path}/_commits")
        )
        return sorted(
            Version(int(number), *rest) for number, *rest in markers if number.isdigit()
        )

    def find(self, label: str) -> Version | None:
        """Return the latest version with the given label, if any."""
        return next(
            (version for version in reversed(self.versions) if version.label == label),
            None,
        )

    def is_at(self, label: str) -> bool:
        """Return whether the latest version has the given label."""
        return bool(self.versions) and self.versions[-1].label == label

    def save(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Write and commit a new version, and return it as read from storage."""
        next_number = self.versions[-1].number + 1 if self.versions else 1
        version = Version(next_number, f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}", label)
        # Skip directories left by uncommitted writes so their files never mix with the retry's output.
        while self._files.exists(self.folder(version)):
            version = version._replace(number=version.number + 1)
        self._write(df, self.folder(version))
        self._files.mark(
            f"{self.path}/_commits/{version.number:06d}-{version.saved_at}-{label}"
        )
        self.versions.append(version)
        return self._load(self.folder(version), df.schema)

    def save_once(self, label: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the version with the given label, computing and saving it only if it does not exist."""
        version = self.find(label)
        return self.read_version(version) if version else self.save(compute(), label)

    def materialize(
        self, compute: Callable[[], DataFrame], force: bool = False
    ) -> DataFrame:
        """Reuse the saved table; call `compute` only if no version exists or `force` is set."""
        return self.read() if self.versions and not force else self.save(compute())

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if not self.versions:
            raise FileNotFoundError(f"No finished version in {self.path}")
        return self.read_version(self.versions[-1])

    def read_version(
        self, version: Version, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows written in one version, optionally projected to the columns of `schema`."""
        return self._load(self.folder(version), schema or self.schema)

    def folder(self, version: Version) -> str:
        """Return a version's directory, which external tools can read directly."""
        return f"{self.path}/version={version.number}"

    def partitions_of(self, version: Version) -> dict[str, str]:
        """Map each partition value written in `version`, as a string, to its directory."""
        prefix = f"{self.partition}="
        folder = self.folder(version)
        dir_names = (
            name for name in self._files.names(folder) if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in dir_names}

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, partitionBy=self.partition)

    def _load(self, folder: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(folder, "parquet", schema)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read version or partition directories, including each row's source `version` as a column."""
        schema = StructType([*self.schema, StructField("version", INT)])
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class AppendedTable(SavedTable):
    """An append-only table in which each version adds rows."""

    def partition_folders(self) -> list[tuple[str, str]]:
        """Return a (string value, directory) pair for every partition of every version."""
        return [
            partition
            for version in self.versions
            for partition in self.partitions_of(version).items()
        ]

    def read(self) -> DataFrame:
        return self._scan(
            [self.folder(version) for version in self.versions]
        ).selectExpr(*self.schema.names)


class PartitionedTable(SavedTable):
    """A table with dynamic partition overwrite semantics: each version replaces only the partitions it contains."""

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to the directory of its latest version."""
        return {
            value: folder
            for version in self.versions
            for value, folder in self.partitions_of(version).items()
        }

    def partition_folders(self) -> list[tuple[str, str]]:
        """Return a (string value, directory) pair for every current partition."""
        return list(self.partitions().items())

    def read(self) -> DataFrame:
        return self.read_partitions(self.partitions())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the partitions with the given values."""
        partition_dirs = self.partitions()
        return self._scan([partition_dirs[str(value)] for value in values]).selectExpr(
            *self.schema.names
        )


class KeyedTable(SavedTable):
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    An upsert therefore writes only what changed. After `compact_after` upserts, the table is
    compacted into a full snapshot, so a read never has to merge more versions than that.
    """

    _COMPACTED = "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: str | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, partition)
        self.key = list(key)
        self.compact_after = compact_after

    def save(self, df: DataFrame, label: str = "run") -> DataFrame:
        if len(self._live_versions()) >= self.compact_after:
            super().save(self.read(), self._COMPACTED)
        return super().save(df.selectExpr(*self.schema.names), label)

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        df = self._scan([self.folder(version) for version in live_versions])
        if len(live_versions) > 1:
            version_rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
            df = df.selectExpr("*", f"{version_rank_expr} AS age").filter("age = 1")
        return df.selectExpr(*self.schema.names)

    def _live_versions(self) -> list[Version]:
        last_compaction = self.find(self._COMPACTED)
        return [
            version
            for version in self.versions
            if last_compaction is None or version >= last_compaction
        ]
