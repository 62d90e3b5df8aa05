"""Tests for each pipeline stage and for the queries on the sample tables."""

import html
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_same_table
from weirgate.llm import queries
from weirgate.llm.corpus import SCHEMAS, read_corpus
from weirgate.llm.pieces import default_model_path
from weirgate.plans.workspace import materialize


def write_tables(output_dir: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    rng = random.Random(13)
    texts = {doc_id: random_text(rng, rng.randrange(50, 3000)) for doc_id in range(60)}
    # Add synthetic spam, an exact duplicate, a near duplicate, and null and empty texts.
    texts |= {doc_id: "BUY!! NOW$$$ " * doc_id for doc_id in range(60, 70)}
    texts |= {
        70: texts[0],
        71: texts[1].replace(" ", "  ", 1),
        72: None,
        73: "",
        None: random_text(rng, 4000),
    }
    rows = [
        (doc_id, text, None, "hot" if doc_id and doc_id < 50 else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 60), None) for doc_id in range(70)]
    input_dir = write_tables(tmp_path, documents=rows + rows[5:6], labels=labels)

    docs = with_conflicting_columns(read_corpus(spark, input_dir)).selectExpr(
        "*", "1 AS rate", "2 AS score", "3 AS others"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        ids_by_stage.append(
            [
                row.doc_id
                for row in docs.select("doc_id")
                .orderBy(asc_nulls_last("doc_id"))
                .collect()
            ]
        )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = ids_by_stage
    assert filtered_ids == [*range(6), *range(5, 60), 70, 71, None]
    assert exact_dedup_ids == [*range(1, 60), 70, 71, None]
    assert near_dedup_ids == [*range(1, 60), 70, None]
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and len(set(mixed_ids)) < len(mixed_ids)
        and encoded_ids == mixed_ids
    )

    reference = SentencePieceProcessor(model_file=default_model_path())
    result = records(docs)
    assert all(
        row["lossless"] and row["ids"] == reference.encode(texts[row["doc_id"]])
        for row in result
    )
    assert_conflicting_columns_preserved(result)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[])
    ).isEmpty()


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
        assert_same_table(queries.exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, sample_dir, query, label):
    labels = read_corpus(spark, sample_dir, "labels")
    held_out = records(
        query(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    assert (
        sum(row["predicted"] == row[label] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
    assert not {row["doc_id"] for row in held_out} & set(
        collect_by_id(queries.read_training_labels(spark, sample_dir, label))
    )


def test_extracted_text_matches_article_element_blocks(spark, sample_dir):
    actual = collect_by_id(queries.article_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        ]
        assert actual[page["page_id"]]["text"] == "\n\n".join(filter(None, blocks))
