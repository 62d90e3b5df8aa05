"""Queries that run each operator on its full input table with production settings.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the query is its DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
    xxhash64,
)

from weirgate.llm import (
    exact_dedup,
    extraction,
    line_dedup,
    mixing,
    pieces,
    quality,
    sanitizer,
    simhash,
    toxicity,
)
from weirgate.llm.corpus import read_corpus
from weirgate.llm.identifiers import ENTITY_TYPES

MIX_EXPONENT = 0.5

# Maps each label to (number of folds, fold held out for evaluation). Folds are assigned by the CRC-32 of doc_id.
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    stats_df = quality.compute_corpus_statistics(read_corpus(spark, data_dir))
    model = quality.fit_quality(
        stats_df, read_training_labels(spark, data_dir, "quality")
    )
    scored = quality.score_quality(stats_df, model, col("statistics"))
    return scored.select(
        "doc_id", is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic")),
    )
    return scored.select(
        "doc_id", is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its document count."""
    return mixing.mix_sources(
        read_corpus(spark, data_dir), mixing.temperature_weights(MIX_EXPONENT)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id to keep, which is the largest among documents with identical text."""
    return exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir), keep="largest"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and return each document with its removed ranges."""
    return line_dedup.remove_repeated_chunks(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def _list_digest(column_name: str) -> Column:
    return sha2(concat_ws(",", col(column_name).cast("array<string>")), 256)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids, decoded text and byte offsets."""
    return pieces.encode(
        read_corpus(spark, data_dir), pieces.PieceModel(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("offsets").alias("offsets_hash"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, all spans as ``kind:start:end``, and span and sanitized text hashes."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(formatted, ",")

    kind_names = [kind.name for kind in ENTITY_TYPES]
    return sanitizer.sanitize(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ],
        sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extraction.extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
