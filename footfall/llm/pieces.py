"""Encode text with a SentencePiece model via the ``tokenizers`` library, and decode token ids."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from footfall.llm import piece_model
from footfall.llm.batches import (
    binary_array,
    get_byte_buffers,
    list_array,
    lengths_to_offsets,
    chunked_udf,
    struct_array,
)
from footfall.llm.corpus import sanitized_text, with_derived_columns
from footfall.llm.piece_model import (
    SPACE_MARKER,
    PieceModel,
    build_tokenizer,
    parse_model,
)
from footfall.llm.words import TokenizedTexts

# Each task clears its encoding cache once the cached words exceed this many characters in total.
REMEMBERED = 6_000_000
# Limit the batch size because the tokenizer libraries return large objects for each word.
WORDS_PER_CALL = 2_000

_MAX_FRAGMENTS = 64
_UNIT_SCHEMA = pa.schema(
    {"text": pa.string(), "ids": pa.list_(pa.int32()), "disputed": pa.bool_()}
)
_ENCODED_TYPE = "struct<ids: array<int>, parity: boolean, round_trip: boolean>"
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def _can_encode_by_word(model: PieceModel) -> bool:
    """Check if per-word encoding gives the same ids, with each word's prefix replacing a space."""
    spans_words = any(
        SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    may_add_spaces = model.character_map and not model.collapses_spaces
    return model.adds_prefix and not spans_words and not may_add_spaces


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of interior spaces not preceded by a space or ``SPACE_MARKER``."""
    spaces = np.flatnonzero((data == ord(" ")) & (np.roll(data, 1) != ord(" ")))
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    reversed_marker = enumerate(reversed(SPACE_MARKER.encode()), 1)
    marker_matches = [
        data.take(spaces - distance, mode="clip") == byte
        for distance, byte in reversed_marker
    ]
    return spaces[
        ~(
            is_text_boundary[spaces]
            | is_text_boundary[spaces + 1]
            | np.all(marker_matches, axis=0)
        )
    ]


def _split_into_units(texts: pa.Array, by_word: bool) -> TokenizedTexts:
    """Split texts into independently encoded units, dropping the space at each split point."""
    data, offsets = get_byte_buffers(texts)
    split_points = _find_word_boundaries(data, offsets) if by_word else offsets[:0]
    bounds = np.sort(np.concatenate([offsets, split_points]))
    parts = binary_array(
        np.delete(data, split_points), bounds - np.searchsorted(split_points, bounds)
    )
    units = parts.view(pa.string()).dictionary_encode()
    row_offsets = np.arange(len(offsets)) + np.searchsorted(split_points, offsets)
    return TokenizedTexts(units.dictionary, units.indices.to_numpy(), row_offsets)


class Decoder:
    """Decode a chunk of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        def decode_piece(piece: piece_model.Piece) -> bytes:
            if piece.kind == piece_model.BYTE:
                return bytes.fromhex(piece.text[3:5])
            special_surfaces = {
                piece_model.CONTROL: "",
                piece_model.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARKER, " ")
            ).encode()

        self._model = model
        self._surfaces = pa.array(map(decode_piece, model.pieces), pa.large_binary())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in a decoded text that were added by the encoder."""
        model, count = self._model, 0
        for piece in (model.pieces[token_id] for token_id in ids):
            if piece.kind != piece_model.CONTROL:
                count += piece.text.startswith(SPACE_MARKER)
                if piece.text != SPACE_MARKER or not model.collapses_spaces:
                    break
        return count if model.adds_prefix or model.collapses_spaces else 0

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        bounds = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[in_vocab]
        data, offsets = get_byte_buffers(self._surfaces.take(ids))
        texts = []
        for start, end in zip(bounds, bounds[1:]):
            raw = data[
                offsets[start] + self._added_spaces(ids[start:end]) : offsets[end]
            ].tobytes()
            try:
                texts.append(raw.decode())
            except UnicodeDecodeError:
                texts.append(
                    _SURROGATE_ESCAPE.sub("�", raw.decode(errors="surrogateescape"))
                )
        return pa.array(texts, pa.string())


class Encoder:
    """Encode a chunk of texts into token ids and validation flags. Instantiated once per task.

    Texts are split into words when the model allows it, so each word is encoded and verified once.
    Encoded units are cached in an Arrow table. Python objects would use several times the memory,
    and the worker would not release it after the task.
    """

    def __init__(
        self, model_bytes: bytes, model: PieceModel, tokenizer_json: str, threads: int
    ) -> None:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._original = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._decode = Decoder(model)
        self._by_word = _can_encode_by_word(model)
        self._known = _UNIT_SCHEMA.empty_table()
        self._characters = 0

    def _encode_new(self, units: pa.Array) -> pa.RecordBatch:
        texts = units.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        reference_ids = self._original.encode(texts, num_threads=1)
        is_mismatch = [
            actual != expected for actual, expected in zip(ids, reference_ids)
        ]
        return pa.record_batch([units, ids, is_mismatch], schema=_UNIT_SCHEMA)

    def _encode(self, units: pa.Array) -> pa.Table:
        """Encode distinct units via the cache. ``disputed`` flags a mismatch with SentencePiece."""
        if self._characters > REMEMBERED:
            self._known, self._characters = _UNIT_SCHEMA.empty_table(), 0
        cache_hits = self._known.filter(pc.is_in(self._known["text"], units))
        cache_misses = units.filter(
            pc.invert(pc.is_in(units, cache_hits["text"].combine_chunks()))
        )
        batches = (
            cache_misses.slice(start, WORDS_PER_CALL)
            for start in range(0, len(cache_misses), WORDS_PER_CALL)
        )
        new_entries = pa.Table.from_batches(
            map(self._encode_new, batches), _UNIT_SCHEMA
        ).combine_chunks()
        self._characters += pc.sum(pc.utf8_length(cache_misses), min_count=0).as_py()
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["text"].num_chunks > _MAX_FRAGMENTS:
            self._known = self._known.combine_chunks()
        encoded = pa.concat_tables([cache_hits, new_entries])
        return encoded.take(pc.index_in(units, encoded["text"].combine_chunks()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        units = _split_into_units(texts, self._by_word)
        encoded = self._encode(units.vocabulary)
        ids_per_unit = encoded["ids"].combine_chunks().take(units.ids)
        ids = list_array(
            ids_per_unit.values, ids_per_unit.offsets.to_numpy()[units.offsets]
        )
        is_mismatch = encoded["disputed"].to_numpy()
        parity = np.diff(lengths_to_offsets(is_mismatch[units.ids])[units.offsets]) == 0
        return struct_array(
            ids=ids, parity=parity, round_trip=pc.equal(self._decode(ids), texts)
        )


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with the local SentencePiece model at ``model_path``.

    No BOS or EOS token is added. Each task uses ``threads`` threads, but a Python worker's thread
    count is fixed on first use. ``parity`` indicates whether the ``sentencepiece`` library gives
    the same ids for every word, and ``round_trip`` whether the ids decode to the original text.
    The round trip fails if normalisation changes the text or the text contains the marker U+2581.

    Null and empty texts produce no ids. Rows are encoded independently, regardless of document id.
    Existing columns with the same name as an output column are overwritten.
    """
    model_bytes = Path(model_path).read_bytes()
    model = parse_model(model_bytes)
    tokenizer_json = build_tokenizer(model).to_str()
    return with_derived_columns(
        docs,
        chunked_udf(
            lambda: Encoder(model_bytes, model, tokenizer_json, threads),
            _ENCODED_TYPE,
            sanitized_text(),
        ),
        lambda encoded: {
            "token_ids": encoded["ids"],
            "parity": encoded["parity"],
            "round_trip": encoded["round_trip"],
        },
    )


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``.

    Control tokens, nulls and out-of-vocabulary ids are skipped, and a null list decodes to an empty
    string. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = parse_model(Path(model_path).read_bytes())
    return rows.withColumn(
        "text", chunked_udf(lambda: Decoder(model), "string", col("token_ids"))
    )
