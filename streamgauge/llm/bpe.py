"""Byte-pair encoding (BPE) and decoding, using the token ids from a ``tokenizers`` file.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, the format that
training jobs memory-map. Read a value with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import json
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, substring
from tokenizers import Tokenizer

from streamgauge.llm.arrays import binary_array, byte_view, lengths_to_offsets
from streamgauge.llm.corpus import sanitized_text, with_fields
from streamgauge.llm.merges import MergeTable
from streamgauge.llm.tasks import make_text_udf
from streamgauge.llm.words import Words
from streamgauge.sources.files import Location

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000

# Preprocessing for end-of-word vocabularies. It drops whitespace, so words encode independently.
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECES},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_find_pieces = regex.compile(_WORD_PIECES).findall
# Latin letters and symbols are already normalized, and have the same class in every Unicode version.
_find_non_latin = regex.compile(r"[^!-~¡-ɏ]").search

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))
_BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(0x100)
]


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, without inserting special tokens.

    Null or empty text yields no tokens. Rows are encoded independently, without a shuffle, so ids
    and duplicate rows have no effect. Other columns are preserved unless an output column has the
    same name, and empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_codec.value.encode(texts), "binary"
    )
    return _with_token_count(docs.withColumn("token_ids", encode_udf(sanitized_text())))


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded_text``, including special tokens.

    Null decodes to an empty string. Unknown ids and the trailing bytes of a truncated id are
    skipped.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    decode_udf = make_text_udf(
        df.sparkSession, lambda ids: broadcast_codec.value.decode(ids), "string"
    )
    ids = coalesce("token_ids", lit(b""))
    complete_ids = substring(ids, 1, length(ids) - length(ids) % TOKEN_DTYPE.itemsize)
    return df.withColumn("decoded_text", decode_udf(complete_ids))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one worker instead of two."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        columns = {"token_ids": ids, "decoded_text": broadcast_codec.value.decode(ids)}
        return pa.record_batch(columns).to_struct_array()

    round_trip_udf = make_text_udf(
        docs.sparkSession, round_trip, "token_ids binary, decoded_text string"
    )
    return _with_token_count(with_fields(docs, round_trip_udf(sanitized_text())))


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (length("token_ids") / TOKEN_DTYPE.itemsize).cast("long")
    )


class BytePairCodec:
    """A byte-level BPE tokenizer. Its broadcast size depends only on the tokenizer file."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        _validate_tokenizer_spec(spec)
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            [vocabulary[token] for token in (*pair, "".join(pair))] for pair in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64))
        self._inner_ids = np.array([vocabulary[char] for char in _BYTE_TO_UNICODE])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in _BYTE_TO_UNICODE]
        )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._by_word = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and (
            spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(len(content.split()) == 1 for content in self._special)
        )
        self._remembered: dict[bytes, bytes] = {}

        self._spaced = spec["decoder"] is None
        to_bytes = str.encode if self._spaced else _raw_bytes
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load a tokenizer file. Only the driver needs access. A path without a scheme is local."""
        return cls(
            Location(
                spark, f"file:{path}" if path.startswith("/") else path
            ).read_json()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into one binary value of token ids."""
        if not self._by_word:
            return self._encode_all(texts.to_pylist())
        words = Words.of(texts)
        vocabulary, word_indices = words.distinct()
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._remembered.get, distinct_words)), pa.binary())
        is_cache_miss = encoded.is_null()
        new_words = distinct_words[is_cache_miss.to_numpy(zero_copy_only=False)]
        new_ids = self._encode_all(list(map(bytes.decode, new_words)))
        if free_slots := WORD_CACHE_SIZE - len(self._remembered):
            pairs = zip(new_words, new_ids.to_numpy(zero_copy_only=False))
            self._remembered.update(
                islice((pair for pair in pairs if len(pair[0]) <= 16), free_slots)
            )
        return _concat_by_offsets(
            pc.replace_with_mask(encoded, is_cache_miss, new_ids).take(word_indices),
            words.offsets,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode binary token ids to text. Tokens are joined by spaces if the spec has no decoder."""
        data, byte_offsets = byte_view(token_ids)
        tokens = self._spellings.take(
            np.minimum(data.view(TOKEN_DTYPE), len(self._spellings) - 1)
        )
        offsets = byte_offsets // TOKEN_DTYPE.itemsize
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if self._spaced:
            token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
            return pc.binary_join(token_lists, b" ").cast("string")
        texts = _concat_by_offsets(tokens, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_all(self, texts: list[str]) -> pa.Array:
        """Pre-tokenize the texts, and apply the BPE merges once per distinct piece."""
        piece_lists = list(map(self._pieces, texts))
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.binary()
        ).dictionary_encode()
        data, byte_offsets = byte_view(pieces.dictionary)
        symbols = self._inner_ids[data]
        last_byte_idx = byte_offsets[1:] - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        ids, lengths = self._merges.apply(symbols, np.diff(byte_offsets))
        encoded = binary_array(
            ids.astype(TOKEN_DTYPE), lengths_to_offsets(lengths)
        ).take(pieces.indices)
        if encoded.null_count:
            special_tokens = chain.from_iterable(
                map(self._special_pattern.findall, texts)
            )
            ids = np.array(
                [self._special[content] for content in special_tokens], TOKEN_DTYPE
            )
            special_ids = binary_array(ids, np.arange(len(ids) + 1))
            encoded = pc.replace_with_mask(encoded, encoded.is_null(), special_ids)
        return _concat_by_offsets(
            encoded,
            lengths_to_offsets(
                np.fromiter(map(len, piece_lists), np.int64, len(piece_lists))
            ),
        )

    def _pieces(self, text: str) -> list[bytes | None]:
        """Pre-tokenize a text into independently merged pieces, with None for each special token."""
        parts = self._special_pattern.split(text)
        if self._by_word and len(parts) == 1 and not _find_non_latin(text):
            return [piece.encode() for piece in _find_pieces(text.lower())]
        pieces: list[bytes | None] = []
        for part in parts[::2]:
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            pieces += [
                _raw_bytes(piece)
                for piece, _ in self._splitter.pre_tokenize_str(normalized)
            ]
            pieces.append(None)
        return pieces[:-1]


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = byte_view(values)
    return binary_array(data, byte_offsets[offsets])


def _raw_bytes(name: str) -> bytes:
    return name.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
