"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import duckdb
from pyspark.sql.types import StructType

from shelfrank.sources.schemas import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "ids",
    "kept",
    "keep_id",
    "node",
    "spans",
    "start",
    "count",
    "score",
    "host",
    "payload",
    "_lane",
)


def create_dataframe(spark, rows, schema_ddl=DOCUMENTS_SCHEMA, partitions=2):
    """Create a DataFrame from `rows` with the given number of partitions."""
    return create_small_dataframe(
        spark, rows, StructType.fromDDL(schema_ddl)
    ).repartition(partitions)


def with_clashing_columns(rows):
    return rows.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or iterable as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne", "dri", "pa"),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def find_connected_components(node_ids, edges):
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's  a  test,\r\n\r\nwe'll SEE'S 12345 ²½ ",
    "a  <|endoftext|>b\n <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u0301x Привет \u037e",
    "x\u00a0 y \u00a0z \u2003 w\u3000\u0085v \x1c\x00 u\x7f",
    "漢字かな 👩‍👩‍👧 \U0010ffff",
    "a" * 999 + " " * 7 + "=" * 301 + "\n" * 5,
]


def run_duckdb_query(query, folder):
    """Run a DuckDB query against the documents and benchmark tables in `folder` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(query).fetchall()
