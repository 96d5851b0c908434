"""CSV format for saved tables, with a header row and the key in an unnamed first column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.saved import SavedTable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_RECORDS_PER_FILE = 250_000


def write_keyed_csv(rows: DataFrame, path: str) -> None:
    """Write `rows`, whose first column is the key, to a new directory of CSV files."""
    unnamed_key_df = rows.toDF("", *rows.columns[1:])
    unnamed_key_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_keyed_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read keyed CSV files, mapping columns to `schema` by position and empty values to null.

    The line separator is explicit because auto-detection rewrites line breaks inside quoted values.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, lineSep=line_sep, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


class KeyedCsvTable(SavedTable):
    """A saved table that stores each version as a directory of keyed CSV files."""

    def _write(self, rows: DataFrame, folder: str) -> None:
        write_keyed_csv(rows, folder)

    def _load(self, folder: str, schema: StructType | None) -> DataFrame:
        return read_keyed_csv(self.spark, folder, schema)
