"""Access to a job's input and output tables."""

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.text import finite_or_null
from shelfrank.session import run_in_parallel, new_run_folder
from shelfrank.sources.bucketed import BucketedTable
from shelfrank.sources.files import Files
from shelfrank.sources.saved import SavedTable
from shelfrank.sources.schemas import (
    INPUT_SCHEMAS,
    check_schema,
    create_small_dataframe,
)

BACKUP_LABEL = "backup"

# Every scoring run joins these tables, so they are bucketed by product ID.
PRODUCT_KEYED_TABLES = ("current_listing", "spec_sheets", "min_prices")


def nullify_non_finite_price(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite `price` values with null, since they represent missing prices."""
    if "price" not in df.columns:
        return df
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS price" if name == "price" else name
            for name in df.columns
        )
    )


class Workspace:
    """A read-only input directory of `<table>.parquet` datasets and an output directory of saved tables.

    A table refreshed into the output directory by an earlier job takes precedence over the input of
    the same name, so jobs that share both directories can be chained. Without `out_dir`,
    outputs go to a new directory under `spark.checkpoint.dir`, and `is_kept` is false.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.is_kept = bool(out_dir)
        self._data_dir = str(data_dir).rstrip("/")
        self._out_dir = str(out_dir).rstrip("/") if out_dir else None
        self._tables: dict[str, SavedTable] = {}
        self._read: set[str] = set()
        self._checked: set[str] = set()

    def source(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table with its declared schema. A missing `optional` table yields an empty DataFrame."""
        if optional and not self.has_source(name):
            return create_small_dataframe(self.spark, [], INPUT_SCHEMAS[name])
        self._read.add(name)
        return nullify_non_finite_price(
            self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.source_path(name))
        )

    def source_files(self, name: str) -> DataFrame:
        """List the `path`, `length` and `modified` time of an input table's files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(self.source_path(name))
        return files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )

    def source_part(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of an input table's files."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        base_path = self.source_path(name)
        if self._input_files.is_folder(base_path):
            reader = reader.option("basePath", base_path)
        return nullify_non_finite_price(reader.parquet(*paths))

    def current(self, name: str) -> DataFrame:
        """Read the latest refreshed version of an input table, falling back to the original input."""
        if not self.is_saved(name):
            return self.source(name)
        table = self.table(name)
        return table.read_version(table.versions[-1], INPUT_SCHEMAS[name])

    def check(self, *names: str) -> None:
        """Validate the schemas of the named inputs and all inputs read so far, raising `SchemaError` on a mismatch.

        A renamed column would be read as null, so this check runs before any output is published.
        """

        def validate_source_schema(name: str) -> None:
            check_schema(name, self.spark.read.parquet(self.source_path(name)).schema)

        requested = {
            name for name in names if not self.is_saved(name) and self.has_source(name)
        }
        if unchecked := (requested | self._read) - self._checked:
            run_in_parallel(
                self.spark,
                *(partial(validate_source_schema, name) for name in unchecked),
            )
            self._checked |= unchecked

    def source_path(self, name: str) -> str:
        """Return the path of an input table, which is a Parquet file or directory."""
        return f"{self._data_dir}/{name}.parquet"

    def path(self, name: str) -> str:
        """Return the path of an output."""
        self._out_dir = self._out_dir or new_run_folder(self.spark)
        return f"{self._out_dir}/{name}"

    def table(self, name: str) -> SavedTable:
        """Return an output table in which each write is a full snapshot."""
        if name not in self._tables:
            table_factory = (
                partial(BucketedTable, key="product_id")
                if name in PRODUCT_KEYED_TABLES
                else SavedTable
            )
            self._tables[name] = table_factory(self.spark, self.path(name))
        return self._tables[name]

    def is_saved(self, name: str) -> bool:
        """Return whether the output directory contains a committed version of the table."""
        if self._out_dir is None:
            return False
        return bool(
            (self._tables.get(name) or SavedTable(self.spark, self.path(name))).versions
        )

    def is_current(self, name: str, *input_names: str) -> bool:
        """Return whether a table is saved and labelled with the current `stamp` of its inputs."""
        return self.is_saved(name) and self.table(name).is_at(self.stamp(*input_names))

    def save(
        self, name: str, df: DataFrame, label: str = "run", **side_outputs: DataFrame
    ) -> DataFrame:
        """Write a job's result and side outputs in parallel, and return the result as read from storage."""
        self.check()
        outputs = {name: df, **side_outputs}
        writes = [
            partial(self.table(table_name).save, output_df, label)
            for table_name, output_df in outputs.items()
        ]
        return run_in_parallel(self.spark, *writes)[0]

    def stamp(self, *names: str, settings: object = None) -> str:
        """Return a fingerprint of the named tables and the job's settings, for use as a version label."""

        def get_table_state(name: str) -> object:
            if self.is_saved(name):
                return SavedTable(self.spark, self.path(name)).versions[-1]
            return self.has_source(name) and self._input_files.fingerprint(
                self.source_path(name)
            )

        return hashlib.sha256(
            repr([settings, *map(get_table_state, names)]).encode()
        ).hexdigest()[:16]

    def refresh(
        self, name: str, label: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Recompute and save a table, unless its latest version already has `label`.

        The first refresh of an input table saves the original as version 1 to keep a timestamped backup.
        """
        table = self.table(name)
        if table.is_at(label):
            return table.read()
        if name in INPUT_SCHEMAS and not table.versions and self.has_source(name):
            self.save(name, self.source(name), BACKUP_LABEL)
        return self.save(name, compute(), label)

    def has_source(self, name: str) -> bool:
        """Return whether the input table exists. Before the first crawl, only the page tables do."""
        return self._input_files.exists(self.source_path(name))

    @cached_property
    def _input_files(self) -> Files:
        return Files(self.spark, self._data_dir)
