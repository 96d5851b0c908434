"""Corpus processing jobs. Each applies one operator, with production settings, to a full table in `data_dir`."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import (
    alignment,
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    lexical_search,
    lm_scoring,
    near_dedup,
    packing,
    substring_dedup,
    tokenizations,
    unigram,
    url_filter,
    warc,
)
from shelfrank.llm.documents import select_keyed_texts
from shelfrank.llm.pii.detection import train_default_detector, with_pii_spans
from shelfrank.llm.pii.patterns import RULE_BASED_KINDS
from shelfrank.llm.tokens import TOKEN_DTYPE, tokenizer_json, vocabulary_size
from shelfrank.llm.url_filter import SiteRule
from shelfrank.session import (
    repartition_small_input,
    new_run_folder,
    materialize_as_parquet,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB SQL equivalent of `benchmark_matches`.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT FALSE AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT DISTINCT TRUE, item_id, text FROM benchmark
    )
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), earnings AS (
    SELECT doc_id, term, tf, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
        25 + (75 * length * n_documents) // n_terms AS norm
    FROM (SELECT *, count(DISTINCT doc_id) OVER () AS n_documents, sum(tf) OVER () AS n_terms FROM postings)
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM terms JOIN earnings USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# DuckDB SQL equivalent of `repeated_passages`.
REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a file or a directory, from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> str:
    """Return a SQL predicate for membership in the given fold. Documents with a null id belong to no fold."""
    return f"crc32(string(doc_id)) % {n_folds} <=> {fold}"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained after exact deduplication, its duplicate group size and its text hash."""
    docs = read_table(spark, data_dir, "documents")
    digests = (
        select_keyed_texts(docs)
        .selectExpr("doc", "sha2(text, 256) AS text_sha256")
        .dropDuplicates(["doc"])
    )
    duplicate_groups = exact_dedup.find_exact_duplicates(docs).join(digests, "doc")
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds of documents that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out_expr = _in_fold(3, 1)
    dictionaries = language_id.train_dictionaries(docs.filter(f"NOT ({held_out_expr})"))
    predictions = language_id.identify_languages(docs, dictionaries)
    return predictions.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "lang_pred", "score", "rejected"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    archive_dir = out_dir or new_run_folder(spark)
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), content_length) AS payload_bytes",
        "coalesce(sha1(payload), digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed chunk's token ids so that a data loader can verify them."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each chunk."""
    tokenizer_config = tokenizer_json(WORD_TOKENIZER, tokenizer_dir)
    return with_checksums(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), tokenizer_config
        )
    ).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, in which the smallest id is the one to keep."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows", "doc")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and hash of each document's rule-based PII spans, plus all its spans, including learned kinds."""

    def serialize_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pii_spans(docs, train_default_detector(spark)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULE_BASED_KINDS
        ),
        f"sha2({serialize_spans_sql(f'filter(spans, s -> s.kind IN {RULE_BASED_KINDS})')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and the hashes of its token ids and decoded text."""
    tokenizer_config = tokenizer_json(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_config
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame
) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the URL `blocklist`."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), blocklist, SITE_RULES
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking pairs with cosine similarity of at least 0.9."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the attention model and a word unigram model.

    Both models train on the six sevenths of documents that are not `held_out`; a null id is never held out. Null
    text is treated as empty, and texts are scored without truncation. Duplicate rows each count in training but
    are deduplicated in the output. Other columns are ignored, and empty input produces empty output.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out_expr = _in_fold(7, 2)
    tokenizer_config = tokenizer_json(WORD_TOKENIZER, tokenizer_dir)
    texts = select_keyed_texts(docs, f"{held_out_expr} AS held_out")
    token_ids = lm_scoring.encode_compact_ids(spark, "text", tokenizer_config).alias(
        "ids"
    )
    keyed_docs = lm_scoring.with_sample_keys(
        repartition_small_input(texts).select(
            "doc", "doc.doc_id", "held_out", token_ids
        )
    )
    encoded = materialize_as_parquet(keyed_docs, compression="zstd")
    model = lm_scoring.train_model(
        encoded.filter("NOT held_out"), vocabulary_size(tokenizer_config)
    )
    scores = encoded.select(
        "doc", "held_out", lm_scoring.log10_probability("ids", model).alias("score")
    )
    baseline_scores = unigram.unigram_scores(
        docs, docs.filter(f"NOT ({held_out_expr})")
    )
    joined_scores = scores.dropDuplicates(["doc"]).join(baseline_scores, "doc")
    return joined_scores.select(
        "doc.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item, to detect test set contamination."""
    return lexical_search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the remaining text.

    A passage is removed if it also appears in a document with a smaller id.
    """
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def _compute_group_digests(*tokens: pa.Array) -> pa.Array:
    serialized_groups = alignment.format_groups(*tokens).to_pylist()
    return pa.array(
        [
            hashlib.sha256(groups).hexdigest() if groups else ""
            for groups in serialized_groups
        ],
        pa.string(),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report the corpus frequency of its alignment links."""
    byte_tokenization = tokenizations.build_byte_bpe_tokenization(
        spark, tokenizer_json(BYTE_TOKENIZER, tokenizer_dir)
    )
    sentencepiece_tokenization = tokenizations.build_sentencepiece_tokenization(
        spark, tokenizations.read_sentencepiece_model(PIECE_TOKENIZER, tokenizer_dir)
    )
    aligned = materialize_as_parquet(
        alignment.align(
            repartition_small_input(read_table(spark, data_dir, "documents")),
            byte_tokenization,
            sentencepiece_tokenization,
        )
    )
    digests = alignment.apply_alignment_udf(_compute_group_digests, "string").alias(
        "groups_sha256"
    )
    return alignment.with_link_support(
        aligned, materialize_as_parquet(alignment.count_links(aligned)), digests
    )
