from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_executed_plan,
    records,
    with_conflicting_columns,
)
from tests.support import table
from weirgate.llm.pieces import PieceModel, decode, default_model_path, encode

# Characters that normalization expands, composes, maps to spaces or deletes, plus some that are out of vocabulary.
EDGE_CASE_TOKENS = st.sampled_from(
    [*" \t\n\0\x01▁aAeéﬁ①㌔ｶﾞ̣́ ​¨ﷺ각😀𪚥", "<s>", "＜Ｘ＞"]
)
TEXTS = st.lists(EDGE_CASE_TOKENS | st.characters(codec="utf-8"), max_size=24).map(
    "".join
)
VARIANTS = list(
    product(["identity", "nfkc", "nmt_nfkc_cf"], ["plain", "trimming", "odd"])
)


@pytest.fixture(scope="module", params=VARIANTS, ids="-".join)
def models(request, tmp_path_factory):
    """Return a PieceModel, its segmenter and a reference processor for a normalization variant of the public model."""
    rule_name, variant = request.param
    proto = ModelProto.FromString(Path(default_model_path()).read_bytes())
    compiled_spec = NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    )
    proto.normalizer_spec.precompiled_charsmap = compiled_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = variant != "plain"
    if variant == "odd":
        (
            proto.trainer_spec.treat_whitespace_as_suffix,
            proto.trainer_spec.byte_fallback,
        ) = (True, False)
        del proto.pieces[3:259]
        proto.pieces.add(piece="＜Ｘ＞", type=ModelProto.SentencePiece.USER_DEFINED)
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(proto.SerializeToString())
    model = PieceModel(str(path))
    return (
        model,
        SentencePieceProcessor(model_proto=model.segmenter),
        SentencePieceProcessor(model_file=str(path)),
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=150)
@given(text=TEXTS)
@example(text="  ﬁ é  ¨ ▁ ")
def test_ids_and_spans_match_sentencepiece(models, text):
    model, segmenter, reference = models
    ids, offsets = model.encode(segmenter, text.encode())
    expected = reference.encode_as_proto(text).pieces
    assert list(zip(ids, offsets, offsets[1:])) == [
        (piece.id, piece.begin, piece.end) for piece in expected
    ]


def test_edge_case_rows_round_trip(spark):
    model = PieceModel()
    reference = SentencePieceProcessor(model_file=default_model_path())
    edge_cases = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "né 😀\0 𪚥\n"),
        (5, "x"),
        (5, "x"),
    ]
    edge_cases.append((6, "long é " * 350_000))
    encoded = encode(
        with_conflicting_columns(make_documents(spark, edge_cases)).withColumn(
            "ids", lit(0)
        ),
        model,
        round_trip=True,
    )
    rows = records(encoded.withColumn("again", decode(col("ids"), model)))
    assert len(rows) == len(edge_cases)
    for row in rows:
        text, offsets = row["text"] or "", row["offsets"]
        assert (
            row["ids"] == reference.encode(text)
            and row["decoded"] == row["again"] == text
        )
        assert offsets == sorted(offsets)
        assert (len(offsets), offsets[0], offsets[-1]) == (
            len(row["ids"]) + 1,
            0,
            len(text.encode()),
        )
    assert_conflicting_columns_preserved(rows)


def test_null_or_empty_ids_decode_to_empty_string(spark):
    ids = table(spark, [(None,), ([],), ([None],)], "ids array<bigint>")
    assert [
        row[0] for row in ids.select(decode(col("ids"), PieceModel())).collect()
    ] == ["", "", ""]


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert encode(make_documents(spark, []), PieceModel()).isEmpty()
    assert "Exchange" not in get_executed_plan(
        encode(spark.range(3).selectExpr("string(id) AS text"), PieceModel())
    )
