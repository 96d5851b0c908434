"""Persisted tables bucketed and sorted by key, so they can be joined without a shuffle.

Spark stores bucketing metadata in its catalog, not in the files. Each version therefore records its layout
in a sidecar file and is registered as an external table in the session catalog only while a read is planned
or a write runs. No metastore is needed, and other tools can still read the folder as plain Parquet.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.functions.sql import literal
from shelfrank.sources.saved import SavedTable

_LAYOUT_FILE = "_layout.json"


class BucketedTable(SavedTable):
    """A versioned table with one bucket per shuffle partition, matching the partitioning of aggregations by `key`."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"spark_catalog.default.shelfrank_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, df: DataFrame, folder: str) -> None:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=self._files.qualified(folder)
            )
        layout = {"buckets": num_buckets, "schema": df.schema.jsonValue()}
        self._files.write_text(f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))

    def _load(self, folder: str, schema: StructType | None) -> DataFrame:
        if not self._files.exists(f"{folder}/{_LAYOUT_FILE}"):
            return super()._load(folder, schema)
        layout = json.loads(self._files.read_text(f"{folder}/{_LAYOUT_FILE}"))
        columns_ddl = (
            (schema or StructType.fromJson(layout["schema"])).toNullable().toDDL()
        )
        with self._catalog_name() as table_name:
            self.spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {int(layout["buckets"])} BUCKETS
                LOCATION {literal(self._files.qualified(folder))}""")
            return self.spark.table(table_name)
