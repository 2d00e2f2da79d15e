"""Encode and decode text with a SentencePiece BPE model, matching the output of the SentencePiece library.

The library is only used to load the model file. Each task splits its texts into words, encodes each distinct word
once with a backtracking encoder, and gathers the token ids with Arrow.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.backtracking import NO_PIECE, BacktrackingEncoder
from reelkin.llm.corpus import blockwise_udf, with_struct_fields
from reelkin.llm.text_arrays import Texts, offsets

SPACE_MARKER = "▁"

_BLOCK_BYTES = 1 << 21
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_BYTES = 32

# Detects models that normalize their input, add no leading space, or do not use BPE.
_PROBE_TEXT = (
    "  Unquestionably ﬁne:\tthe internationalization of 1234 Ａ naïve  words\n"
)

_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


@dataclass(frozen=True)
class Vocabulary:
    """The BPE piece (None for special tokens), score and decoded bytes of each token id, plus the byte fallback ids."""

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    surfaces: tuple[bytes, ...]
    byte_ids: tuple[int, ...]


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a BPE model, validating that it has byte fallback, no normalization and no pieces that span words."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    id_to_byte = {
        model.piece_to_id(f"<0x{byte:02X}>"): bytes([byte]) for byte in range(256)
    }
    pieces = []
    surfaces = []
    token_ids = range(model.get_piece_size())
    for token_id in token_ids:
        is_special = (
            model.is_byte(token_id)
            or model.is_control(token_id)
            or model.is_unknown(token_id)
        )
        pieces.append(
            None
            if is_special
            else model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
        )
        surfaces.append(
            id_to_byte.get(token_id)
            or (pieces[-1] or model.decode([token_id])).encode()
        )
    vocabulary = Vocabulary(
        tuple(pieces),
        tuple(map(model.get_score, token_ids)),
        tuple(surfaces),
        tuple(id_to_byte),
    )
    if (
        len(id_to_byte) < 256
        or any(" " in piece.lstrip(" ") for piece in filter(None, pieces))
        or _get_codec(vocabulary).encode(pa.array([_PROBE_TEXT])).to_pylist()
        != model.encode([_PROBE_TEXT], num_threads=1)
    ):
        raise ValueError(
            f"not a lossless word-wise merge model with byte fallback: {model_path}"
        )
    return vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``ids``, without BOS or EOS tokens. ``and_decode`` adds ``decoded`` in the same pass.

    Null and empty texts produce no tokens, and texts and words are never truncated. Ties between merges go to the
    leftmost. All rows are returned, including those with null or duplicate ids, and empty input gives empty output.
    Existing columns with the same names as the output columns are overwritten, and all others pass through.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)] if and_decode else [ids], list(schema)
        )

    schema = {"ids": "array<int>"} | ({"decoded": "string"} if and_decode else {})
    result = blockwise_udf(
        encode_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
        _BLOCK_BYTES,
    )("text")
    return with_struct_fields(docs, result)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token ``ids`` into a ``decoded`` text column.

    Null and empty lists decode to an empty string, and null ids are skipped. Each invalid UTF-8 byte is replaced
    with U+FFFD. An id outside the vocabulary raises an error.
    """

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_codec(vocabulary).decode(ids)

    return df.withColumn("decoded", decode_batch(F.array_compact("ids")))


class _Codec:
    """Encodes and decodes Arrow columns, with a bounded cache for the encodings of short words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        piece_to_id = {
            piece: token_id for token_id, piece in enumerate(vocabulary.pieces) if piece
        }
        self.encoder = BacktrackingEncoder(piece_to_id, vocabulary.scores)
        self.surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self.is_piece = np.array([piece is not None for piece in vocabulary.pieces])
        self.remembered: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> pa.Array:
        column = pc.replace_substring(
            column.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
        )
        texts = Texts.of(
            pc.if_else(
                pc.equal(column, ""),
                column,
                pc.binary_join_element_wise("", column, " "),
            )
        )
        is_space = texts.data == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_bounds).to_arrow().dictionary_encode()

        get_cached = self.remembered.get
        encodings = [
            get_cached(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        token_counts = np.fromiter(map(len, encodings), np.int64, len(encodings)) // 4
        ids_per_word = pa.ListArray.from_arrays(
            offsets(token_counts), np.frombuffer(b"".join(encodings), np.int32)
        )
        ids_per_word = ids_per_word.take(words.indices)
        first_word_indices = np.searchsorted(word_bounds, texts.bounds)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode(errors="replace")
        ids = self.encoder.encode(word)
        if NO_PIECE in ids:
            ids = self._with_raw_bytes(word, ids)
        packed_ids = array("i", ids).tobytes()
        if len(word_bytes) <= _MAX_CACHED_WORD_BYTES:
            if len(self.remembered) >= _WORD_CACHE_SIZE:
                # Evict the newest entries, since the words seen first tend to be the most frequent.
                for _ in range(_WORD_CACHE_SIZE // 4):
                    self.remembered.popitem()
            self.remembered[word_bytes] = packed_ids
        return packed_ids

    def _with_raw_bytes(self, word: str, piece_ids: list[int]) -> list[int]:
        ids, position = [], 0
        for piece_id in piece_ids:
            if piece_id == NO_PIECE:
                ids += [
                    self.vocabulary.byte_ids[byte] for byte in word[position].encode()
                ]
                position += 1
            else:
                ids.append(piece_id)
                position += len(self.vocabulary.pieces[piece_id])
        return ids

    def decode(self, column: pa.Array) -> pa.Array:
        ids = column.flatten().to_numpy()
        row_offsets = offsets(column.value_lengths().fill_null(0).to_numpy())
        tokens = Texts.of(self.surfaces.take(ids))
        texts = Texts(tokens.data, tokens.bounds[row_offsets])
        decoded = texts.to_arrow().view(pa.string())
        # Encoder output never needs repair: it has no control tokens, and its byte tokens form valid UTF-8.
        if not (np.diff(tokens.bounds).all() and _is_valid(decoded)):
            decoded = pa.array(
                [self._repaired(row or []) for row in column.to_pylist()], pa.string()
            )
        starts_with_piece = np.zeros(len(column), bool)
        non_empty_rows = np.flatnonzero(np.diff(texts.bounds))
        starts_with_piece[non_empty_rows] = self.is_piece[
            ids[tokens.rows_at(texts.bounds[non_empty_rows])]
        ]
        has_dummy_prefix = pc.and_(pc.starts_with(decoded, " "), starts_with_piece)
        return pc.if_else(
            has_dummy_prefix, pc.utf8_replace_slice(decoded, 0, 1, ""), decoded
        )

    def _repaired(self, ids: list[int]) -> str:
        """Decode ids, replacing invalid UTF-8 bytes with U+FFFD. A control token also terminates a byte sequence."""
        runs = groupby(
            (self.vocabulary.surfaces[token_id] for token_id in ids), key=bool
        )
        return "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        ).translate(_INVALID_BYTES)


def _is_valid(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    """Return this process's cached codec, which is reused across tasks."""
    return _Codec(vocabulary)
