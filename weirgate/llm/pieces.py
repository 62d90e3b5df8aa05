"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Texts are normalised here so that each byte's source offset can be tracked. The sentencepiece library
only segments the normalised text, and piece boundaries are then mapped back to source offsets.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from weirgate.llm.corpus import (
    pack_columns,
    split_batches_by_bytes,
    unpack_columns,
    to_utf8_bytes,
    text_or_empty,
)
from weirgate.llm.piece_normalizer import CharacterMap, Normalizer

MODEL_FILE = "piece_bpe_32k.model"


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceModel:
    """A SentencePiece model split into a normaliser and a segmenter with normalisation disabled.

    The model file is read on the driver and serialised with the tasks.
    """

    def __init__(self, path: str | None = None):
        self.serialized = Path(path or default_model_path()).read_bytes()
        model = model_format.ModelProto.FromString(self.serialized)
        piece_types = model_format.ModelProto.SentencePiece
        spec = model.normalizer_spec
        self.normalize = Normalizer(
            CharacterMap(spec.precompiled_charsmap),
            [
                piece.piece.encode()
                for piece in model.pieces
                if piece.type == piece_types.USER_DEFINED
            ],
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
            spec.escape_whitespaces,
            model.trainer_spec.treat_whitespace_as_suffix,
        )
        self.widths = np.array(
            [
                1 if piece.type == piece_types.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        segmenter = model_format.ModelProto(
            pieces=model.pieces, trainer_spec=model.trainer_spec, normalizer_spec=spec
        )
        self.segmenter = segmenter.SerializeToString()

    def encode(
        self, segmenter: SentencePieceProcessor, text: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their byte offsets in ``text``: each piece's start, then the last piece's end."""
        normalized, source_offsets = self.normalize(text)
        ids = segmenter.encode_as_numpy(normalized)
        if (ids == segmenter.unk_id()).any():
            widths = [
                len(piece.encode())
                for piece in segmenter.encode_as_pieces(normalized.decode())
            ]
        else:
            widths = self.widths[ids]
        return ids, source_offsets[np.append(0, np.cumsum(widths))]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows, dtype=np.int32, casting="same_kind")
    )


def encode(docs: DataFrame, model: PieceModel, round_trip: bool = False) -> DataFrame:
    """Add token ``ids``, matching sentencepiece's output without BOS and EOS, and their byte ``offsets``.

    Piece ``i`` covers the UTF-8 bytes of ``text`` from ``offsets[i]`` up to ``offsets[i + 1]``.
    If a character maps to several pieces, the last covers its bytes and the others have empty spans.
    Null and empty texts get no ids and offsets ``[0]``. Malformed UTF-8 is first replaced with
    U+FFFD. Rows, including duplicates, are encoded independently without a shuffle. With
    ``round_trip``, the same worker also adds ``decoded``, equivalent to calling :func:`decode` on the ids.
    """

    @arrow_udf("struct<ids: array<int>, offsets: array<int>, decoded: string>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter, decoder = (
            SentencePieceProcessor(model_proto=proto)
            for proto in (model.segmenter, model.serialized)
        )
        for texts in split_batches_by_bytes(batches):
            ids, offsets = zip(
                *[model.encode(segmenter, text) for text in to_utf8_bytes(texts)]
            )
            decoded = pa.array(
                [decoder.decode(row) if round_trip else None for row in ids],
                pa.string(),
            )
            yield pa.StructArray.from_arrays(
                [_lists(ids), _lists(offsets), decoded], ["ids", "offsets", "decoded"]
            )

    packed_df = pack_columns(
        docs, pieces=encode_batches(make_valid_utf8(text_or_empty()))
    )
    output_cols = ["ids", "offsets", "decoded"] if round_trip else ["ids", "offsets"]
    return unpack_columns(
        packed_df, **{name: col("pieces")[name] for name in output_cols}
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids with sentencepiece. Null ids are skipped, and a null array gives an empty string."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.serialized)
        for batch in batches:
            texts = [
                (
                    processor.decode(row.values.drop_null().to_numpy())
                    if row.is_valid
                    else ""
                )
                for row in batch
            ]
            yield pa.array(texts, pa.string())

    return decode_batches(ids.cast("array<int>"))
