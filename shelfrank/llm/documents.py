"""Document keys that handle null and duplicate ids.

Operators read the `doc_id` and `text` columns. Joins and aggregations use both as a composite key:
duplicate rows are one document, while different texts with the same id are separate documents.
A null id is treated as a regular id and sorts first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.operators.joins import broadcast_if_small
from shelfrank.session import checkpoint_reliably

DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'variant', xxhash64(coalesce(text, '')))"


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the document key `doc`, `text` with nulls as empty strings, and any extra SQL expressions."""
    return docs.selectExpr(
        f"{DOCUMENT_KEY} AS doc", "coalesce(text, '') AS text", *extra_exprs
    )


def _join_on_document_key(
    docs: DataFrame, decisions_df: DataFrame, how: str
) -> DataFrame:
    keys_df = broadcast_if_small(decisions_df.select("doc"))
    return docs.join(keys_df, expr(DOCUMENT_KEY) == keys_df["doc"], how)


def apply_dedup_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each document marked `kept` in `decisions_df` (`doc`, `n_rows`, `kept`).

    Only dropped or duplicated keys are joined, so texts are not shuffled as long as those keys are few.
    Duplicate rows can differ in their other columns; the row whose JSON sorts first is kept.
    """
    exceptions_df = checkpoint_reliably(
        decisions_df.filter("NOT kept OR n_rows > 1").select("doc", "kept")
    )
    unique_df = _join_on_document_key(docs, exceptions_df, "left_anti")
    duplicate_keys_df = exceptions_df.filter("kept")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = _join_on_document_key(
        docs, duplicate_keys_df, "left_semi"
    ).selectExpr(f"{DOCUMENT_KEY} AS doc", "struct(*) AS fields")
    deduplicated_df = duplicates_df.groupBy("doc").agg(
        expr("min_by(fields, to_json(fields)) AS fields")
    )
    return unique_df.union(deduplicated_df.select("fields.*"))
