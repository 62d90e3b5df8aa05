"""From raw documents to a shuffled mix of token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
Every stage except the last preserves the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from weirgate.llm import exact_dedup, mixing, pieces, quality, simhash
from weirgate.llm.corpus import read_corpus, text_or_empty
from weirgate.llm.queries import MIX_EXPONENT, read_training_labels
from weirgate.plans.workspace import materialize, scratch_scope
from weirgate.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    with scratch_scope(spark):
        model = quality.fit_quality(
            quality.compute_corpus_statistics(docs),
            read_training_labels(spark, sf_dir, "quality"),
        )
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle the rows. Copies of a document share its id."""
    packed = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )
    mixed = mixing.mix_sources(packed, mixing.temperature_weights(MIX_EXPONENT))
    return mixed.select("others.*", "text").to(docs.schema.toNullable())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ``ids`` and ``n_tokens``. ``lossless`` is true if the ids decode back to the text."""
    encoded = pieces.encode(docs, pieces.PieceModel(), round_trip=True)
    metrics = {
        "n_tokens": size("ids").cast("bigint"),
        "lossless": col("decoded") == text_or_empty(),
    }
    return encoded.withColumns(metrics).drop("text", "offsets", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing intermediate results as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
