"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and evaluates only the `docs` it is given. All but the last preserve
their input columns, including extra ones. Every stage accepts an empty table and processes texts without
truncation. Ties between duplicates that differ in other columns go to the row whose JSON sorts first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.llm import exact_dedup, language_id, near_dedup, packing
from shelfrank.llm.pii import detection
from shelfrank.llm.queries import WORD_TOKENIZER, read_table, with_checksums
from shelfrank.llm.tokens import tokenizer_json
from shelfrank.sources.workspace import Workspace


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or cannot be confidently classified as one of the `lang` labels.

    Ties count as ambiguous. All other rows, including duplicates, pass through regardless of their own label.
    """
    return language_id.drop_rejected(docs, language_id.train_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as empty, and null ids sort lowest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null text is treated as empty."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped, and null text stays null.

    Ties between equally likely overlapping candidates go to the longest span, then the earliest.
    """
    redacted_df = detection.redact(docs, detection.train_default_detector(spark))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, one row per chunk with its ids. Null text is treated as empty."""
    return with_checksums(packing.pack_documents(docs, tokenizer_json(WORD_TOKENIZER)))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Outputs are written to `out_dir`, or by default to a new directory under `spark.checkpoint.dir`. Given the
    same `out_dir` and unchanged documents, an interrupted run resumes after its last completed stage.
    """
    workspace = Workspace(spark, sf_dir, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = workspace.stamp("documents")
    for name, stage in STAGES:
        docs = workspace.table(name).save_once(
            fingerprint, partial(stage, spark, docs, sf_dir)
        )
    return docs
