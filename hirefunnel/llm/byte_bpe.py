"""Byte-level BPE tokenization using SentencePiece and a ranked vocabulary.

SentencePiece merges the adjacent pair whose concatenation has the highest score, while byte-level BPE merges the
one with the lowest rank. A model therefore produces the same ids if it uses the vocabulary's tokens as pieces (one
character per byte), negated ranks as scores and no normalization. That model is serialized directly, not trained.
"""

import base64
import codecs
import os
import struct
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hirefunnel.llm import pre_tokens
from hirefunnel.llm.batches import (
    as_list,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
    replace_column,
    share,
)
from hirefunnel.llm.documents import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Maps each byte to one character. None of the characters is whitespace or special to SentencePiece, and each
# takes two bytes in UTF-8.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_ENCODED_ALPHABET = np.frombuffer(_ALPHABET.encode(), np.uint16)

# Limits for each worker's pre-token id cache: the number of entries and the pre-token length in bytes.
_REMEMBERED_COUNT = 600_000
_REMEMBERED_LENGTH = 24


class ByteBpe:
    """Byte-level BPE tokenizer in which ``tokens[n]`` is the token with rank n."""

    def __init__(self, tokens: list[bytes]):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.size = len(tokens)
        self.model = serialize_model(tokens)
        self._classes = pre_tokens.character_classes()
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with a Base64 token and rank per line. Defaults to the multilingual file in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"The ranks in {file} do not run from 0 without gaps.")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, running BPE merges only once per distinct pre-token."""
        matches, text_offsets = pre_tokens.split(texts, self._classes)
        dict_encoded = matches.dictionary_encode()
        offsets, data = to_offsets_and_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            (offsets[text_offsets] // 4).astype(np.int32), data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists decode to empty bytes; out-of-vocabulary ids raise an error."""
        offsets, data = to_offsets_and_bytes(self._tokens.take(ids.flatten()))
        list_offsets = np.concatenate(
            [[0], ids.value_lengths().fill_null(0).to_numpy().cumsum()]
        )
        return from_offsets_and_bytes(
            pa.large_binary(), offsets[list_offsets], data
        ).cast(pa.binary())

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        """The model's pieces, mapped back to bytes."""
        pieces = self._processor.id_to_piece(list(range(self.size)))
        char_to_byte = codecs.charmap_build(_ALPHABET)
        return pa.array(
            [
                codecs.charmap_encode(piece, "strict", char_to_byte)[0]
                for piece in pieces
            ],
            pa.large_binary(),
        )

    def _packed_ids(self, matches: pa.Array) -> pa.Array:
        """Return each pre-token's ids packed as 32-bit integers. Pre-tokens in the vocabulary skip BPE merging."""
        if not 0 < len(self._remembered) <= _REMEMBERED_COUNT:
            self._remembered = {
                token: _pack_ids([rank])
                for rank, token in enumerate(as_list(self._tokens))
            }
        keys = as_list(matches)
        packed = list(map(self._remembered.get, keys))
        if cache_misses := [index for index, ids in enumerate(packed) if ids is None]:
            offsets, data = to_offsets_and_bytes(matches.take(cache_misses))
            mapped = as_list(
                from_offsets_and_bytes(
                    pa.large_string(), 2 * offsets, _ENCODED_ALPHABET[data]
                )
            )
            for index, ids in zip(
                cache_misses,
                map(_pack_ids, self._processor.encode(mapped, num_threads=1)),
            ):
                packed[index] = ids
                if len(keys[index]) <= _REMEMBERED_LENGTH:
                    self._remembered[keys[index]] = ids
        return pa.array(packed, pa.large_binary())

    def __getstate__(self) -> dict:
        return {
            "size": self.size,
            "model": self.model,
            "_classes": self._classes,
            "_remembered": {},
        }


def encode_documents(
    docs_df: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``, plus the ``decoded`` bytes if ``round_trip`` is set.

    Texts are encoded without truncation or special tokens; null and empty texts produce no tokens. Rows are processed
    independently with no shuffle, so null ``doc_id`` values and duplicate rows pass through. Other columns are ignored.
    """
    tokenizer_bc = share(docs_df.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return (
            {"token_ids": ids, "decoded": tokenizer_bc.value.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    output_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return replace_column(
        docs_df.select("doc_id", text_or_empty()), "text", encode, output_ddl
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``token_ids``, which may end partway through a character."""
    tokenizer_bc = share(encoded_df.sparkSession, tokenizer)
    ids_df = encoded_df.select("doc_id", "token_ids")
    return replace_column(
        ids_df,
        "token_ids",
        lambda ids: {"decoded": tokenizer_bc.value.decode(ids)},
        "decoded binary",
    )


def serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize a SentencePiece ``ModelProto`` with ranks as token ids. The required unknown piece comes last."""
    normal_type, unknown_type, bpe_type = 1, 2, 2

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = [
        encode_piece(_token_to_piece(token), -float(rank), normal_type)
        for rank, token in enumerate(tokens)
    ]
    # TrainerSpec: model_type, vocab_size and unk_id.
    trainer_spec = (
        _encode_protobuf_field(3, bpe_type)
        + _encode_protobuf_field(4, len(tokens) + 1)
        + _encode_protobuf_field(40, len(tokens))
    )
    # NormalizerSpec: name, add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, unknown_type),
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
