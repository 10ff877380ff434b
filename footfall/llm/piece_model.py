"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import io
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Matches a byte token like <0x41> up to its first digit-letter boundary, which trained pieces avoid.
_BYTE_NAME_START = "<0(?=x[0-9A-F]{2}>)"


class Piece(NamedTuple):
    """A vocabulary entry whose token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int

    @property
    def name(self) -> str:
        """The converted vocabulary key. A leading space stops normalised text from matching it."""
        return f" {self.text}" if self.kind in (UNKNOWN, CONTROL, UNUSED) else self.text


class PieceModel(NamedTuple):
    """The vocabulary and encoding and decoding settings of a model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while True:
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return value


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("not a SentencePiece model")


def _piece(message: bytes) -> Piece:
    fields = dict(_iter_proto_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(text=fields[1].decode(), score=score, kind=fields.get(3, NORMAL))


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a model file using the field numbers and defaults of SentencePiece's ``ModelProto``."""
    fields = list(_iter_proto_fields(model_bytes))
    trainer_spec, normalizer_spec = (
        dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    model = PieceModel(
        pieces=[
            _piece(message) for field_number, message in fields if field_number == 1
        ],
        algorithm=trainer_spec.get(3, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(35, False)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(2, b""),
        adds_prefix=bool(normalizer_spec.get(3, True)),
        collapses_spaces=bool(normalizer_spec.get(4, True)),
    )
    marks_word_starts = normalizer_spec.get(5, True) and not trainer_spec.get(24, False)
    if (
        not model.pieces
        or model.algorithm not in (UNIGRAM, BPE)
        or not marks_word_starts
    ):
        raise ValueError(
            "only unigram and BPE models that mark the starts of words are supported"
        )
    return model


def _build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.collapses_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.adds_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _build_unigram_model(model: PieceModel, unknown: int) -> models.Model:
    """Build a unigram model, scoring special and byte pieces too low to match literal text."""
    normal_scores = [piece.score for piece in model.pieces if piece.kind == NORMAL]
    penalty_score = (min(normal_scores) - 1) * max(
        len(piece.text) for piece in model.pieces
    )
    vocab = [
        (
            piece.name,
            piece.score if piece.kind in (NORMAL, USER_DEFINED) else penalty_score,
        )
        for piece in model.pieces
    ]
    return models.Unigram(vocab, unknown, model.byte_fallback)


def _build_bpe_model(model: PieceModel, unknown: int) -> models.Model:
    """Build a BPE model, inferring the merges because the model file does not store them.

    Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
    SentencePiece breaks ties by merging leftmost first, which keeps extending the same piece.
    Ranking merges with a longer left part first has the same effect.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = [
        (text[:index], text[index:]) for text in scores for index in range(1, len(text))
    ]
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.name: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[unknown].name,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        ignore_merges=any(piece.kind == USER_DEFINED for piece in model.pieces),
    )


def _build_pre_tokenizers(model: PieceModel) -> Iterator[pre_tokenizers.PreTokenizer]:
    """Isolate user-defined pieces and split literal text that could match a byte token."""
    user_defined = [piece.text for piece in model.pieces if piece.kind == USER_DEFINED]
    if user_defined:
        pattern = "|".join(map(re.escape, sorted(user_defined, key=len, reverse=True)))
        yield pre_tokenizers.Split(Regex(pattern), "isolated")
    if model.byte_fallback and (user_defined or model.algorithm == UNIGRAM):
        yield pre_tokenizers.Split(Regex(_BYTE_NAME_START), "merged_with_previous")


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that reproduces the model's ids. Strings like ``<s>`` are plain text."""
    unk_id = next(
        token_id for token_id, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
    )
    tokenizer = Tokenizer(
        (_build_bpe_model if model.algorithm == BPE else _build_unigram_model)(
            model, unk_id
        )
    )
    tokenizer.normalizer = _build_normalizer(model)
    if splitters := list(_build_pre_tokenizers(model)):
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
    return tokenizer
