"""Corpus table schemas, and the row and text helpers shared by the operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

_SUB_BATCH_BYTES = 2 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a join key for documents whose ids may be null or duplicated. It sorts by id, nulls last.

    Only duplicate rows, with the same id and text, share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_columns(docs_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add temporary columns alongside it, avoiding name collisions."""
    return docs_df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_columns.items()],
    )


def unpack_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns`. Result columns replace those of the same name or are appended."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in result_columns.items()}
    return rows.select(*columns.values())


def split_batches_by_bytes(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches, which Spark limits by row count, into sub-batches by byte size. Individual texts are never split."""
    for texts in batches:
        sub_batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SUB_BATCH_BYTES
        )
        starts = np.flatnonzero(np.diff(sub_batch_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield texts[start:end]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
