"""The rebuilt SentencePiece tokenizers against the original library."""

from __future__ import annotations

import random
import string
import struct
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from footfall.llm import piece_model, queries
from footfall.llm.piece_model import build_tokenizer, parse_model
from footfall.llm.pieces import Decoder, Encoder, decode_pieces
from tests.building import table
from tests.llm.building import by_id, stored_texts

PARTS = [
    " ",
    " ",
    " " * 9,
    "▁",
    "\n",
    "a",
    "b",
    "ab",
    "c",
    "é",
    "😀",
    "\0",
    "<s>",
    "<0x41>",
    "[x]",
]
TEXTS = st.lists(st.sampled_from(PARTS) | st.text(max_size=2), max_size=25).map("".join)


def _varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _varint(number // 128)
    )


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return _varint(number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number * 8 + 2) + _varint(len(value)) + value
    return _varint(number * 8) + _varint(value)


def _small_model(
    algorithm: int, byte_fallback: bool, adds_prefix: bool, collapses: bool
) -> bytes:
    """A model file whose pieces and scores are made up for the test."""
    chance = random.Random(6)
    spelled = [*"▁abc<s>0x41", "ab", "ba", "▁a", "▁ab", "abc"]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("[x]", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256)
        if byte_fallback
    ]
    pieces += [(text, -chance.uniform(1, 5), piece_model.NORMAL) for text in spelled]
    listed = (
        _field(1, text.encode()) + _field(2, score) + _field(3, kind)
        for text, score, kind in pieces
    )
    return (
        b"".join(_field(1, piece) for piece in listed)
        + _field(2, _field(3, algorithm) + _field(35, byte_fallback))
        + _field(3, _field(3, adds_prefix) + _field(4, collapses))
    )


@pytest.fixture(
    scope="module",
    params=[
        None,
        (piece_model.UNIGRAM, True, True, True),
        (piece_model.UNIGRAM, False, False, False),
        (piece_model.BPE, False, True, True),
        (piece_model.BPE, True, False, False),
    ],
    ids=["public", "unigram", "bare unigram", "bpe without bytes", "bare bpe"],
)
def coders(request):
    """The original, the rebuilt tokenizer, and the encoder and decoder for one model."""
    public = Path(queries.tokenizer_path(queries.PIECE_MODEL))
    content = _small_model(*request.param) if request.param else public.read_bytes()
    model = parse_model(content)
    rebuilt = build_tokenizer(model)
    encoder = Encoder(content, model, rebuilt.to_str(), threads=2)
    return SentencePieceProcessor(model_proto=content), rebuilt, encoder, Decoder(model)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(
    texts=["", " ", "a ", "a  ", "a▁ b", *(f"a{' ' * count}b" for count in range(40))]
)
@example(texts=["a", " b", "▁", " a", "\x81 a", "▁ ▁ a", "", ""])
def test_ids_are_those_of_the_original(coders, texts):
    original, rebuilt, encoder, _ = coders
    expected = original.encode(texts)
    assert [encoding.ids for encoding in rebuilt.encode_batch(texts)] == expected
    assert encoder(pa.array(texts)).to_pylist() == [
        {"ids": ids, "parity": True, "round_trip": original.decode(ids) == text}
        for text, ids in zip(texts, expected)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(drawn=st.lists(st.integers(3, 400) | st.just(0), max_size=12))
def test_any_ids_decode_as_in_the_original(coders, drawn):
    original, _, _, decoder = coders
    ids = [1, *(number % len(original) for number in drawn), 1]
    assert decoder(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        original.decode(ids)
    ]


def test_names_of_special_pieces_are_ordinary_text_even_beside_a_user_defined_piece(
    coders,
):
    original, rebuilt, _, _ = coders
    names = ("<s>", "<unk>", "<0x41>", "<0xFE>")
    texts = [
        form.format(name) for name in names for form in ("{}", "[x]{}", "[x]{}[x]")
    ]
    assert [
        encoding.ids for encoding in rebuilt.encode_batch(texts)
    ] == original.encode(texts)


def test_a_character_map_normalises_as_in_the_original():
    without_rules = _small_model(piece_model.UNIGRAM, True, True, True)[:-6]
    rules = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    content = without_rules + rules.serialized_model_proto()
    model = parse_model(content)
    texts = ["ａｂ\u3000 ｃ", "\ta\xa0\n b ", "ﬁ ① e\u0301", "\x01 a"]
    encoded = Encoder(content, model, build_tokenizer(model).to_str(), threads=2)(
        pa.array(texts)
    )
    expected = SentencePieceProcessor(model_proto=content).encode(texts)
    assert model.character_map and encoded.field("ids").to_pylist() == expected


def test_a_difference_from_the_original_is_reported():
    content = _small_model(piece_model.BPE, True, True, False)
    model = parse_model(content)
    lacking = build_tokenizer(model._replace(pieces=model.pieces[:-5]))
    encoded = Encoder(content, model, lacking.to_str(), threads=2)(
        pa.array(["c c", "c ab"])
    )
    assert encoded.field("parity").to_pylist() == [True, False]


def _public_coders() -> tuple[SentencePieceProcessor, Encoder]:
    content = Path(queries.tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    model = parse_model(content)
    encoder = Encoder(content, model, build_tokenizer(model).to_str(), threads=2)
    return SentencePieceProcessor(model_proto=content), encoder


def _random_words(count: int) -> list[str]:
    chance = random.Random(3)
    return ["".join(chance.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def test_a_remembered_word_takes_few_bytes():
    (_, encoder), words = _public_coders(), _random_words(50_000)
    texts = pa.array([" ".join(words)])
    encoder(pa.array(["warm up"]))
    in_arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder(texts)
        in_python, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert in_python + pa.total_allocated_bytes() - in_arrow < 60 * len(words)
    assert peak < 250 * len(words)


@pytest.mark.parametrize("remembered", [0, 500, 10**6])
def test_ids_are_the_same_for_new_remembered_and_forgotten_words(
    monkeypatch, remembered
):
    monkeypatch.setattr("footfall.llm.pieces.REMEMBERED", remembered)
    (original, encoder), words, chance = (
        _public_coders(),
        _random_words(900),
        random.Random(4),
    )
    for _ in range(150):
        texts = [" ".join(chance.choices(words, k=8)) for _ in range(3)]
        assert encoder(pa.array(texts)).field("ids").to_pylist() == original.encode(
            texts
        )


def test_nulls_and_foreign_ids_spell_nothing(spark):
    rows = table(
        spark,
        "doc_id int, token_ids array<int>",
        [(1, None), (2, [None, -1, 272, 10**6])],
    )
    assert by_id(
        decode_pieces(rows, queries.tokenizer_path(queries.PIECE_MODEL)), "text"
    ) == {1: "", 2: "the"}


def test_the_query_gives_the_originals_ids_and_they_decode_to_the_texts(
    spark, data_dir
):
    texts = stored_texts(data_dir)
    path = queries.tokenizer_path(queries.PIECE_MODEL)
    expected = SentencePieceProcessor(model_file=path).encode(list(texts.values()))
    decoded = decode_pieces(queries.sentencepiece_ids(spark, data_dir), path)
    assert by_id(decoded, "token_ids", "n_tokens", "text", "parity AND round_trip") == {
        doc_id: (ids, len(ids), texts[doc_id], True)
        for doc_id, ids in zip(texts, expected)
    }
