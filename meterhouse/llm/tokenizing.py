"""Tokenize documents with the ``tokenizers`` library and split the token ids into pieces."""

import json
import re
import string
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterhouse.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from meterhouse.llm.batches import map_batches

# Per-task token cache size in words, and bytes of text per cache lookup.
REMEMBERED_WORDS, LOOKUP_BYTES = 200_000, 4 << 20
WORDS_PER_CALL = 512
TOKEN_ID_DTYPE = np.dtype("<u4")
# Latin-1 letters, which are unchanged by Unicode normalization.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Preprocessing config of the common lowercasing tokenizers that use an end-of-word suffix.
END_OF_WORD_SUFFIX = "</w>"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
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


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, its index ``piece``, its token offset ``start``, its ``length``, and
    its ``ids`` as little-endian unsigned 32-bit integers. Only a document's last piece can be short.
    Null text is treated as empty and yields one piece containing only ``end_id``. Rows with a null
    or duplicate id are each encoded.
    """
    use_word_cache = supports_word_caching(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = _WordEncoder(tokenizer) if use_word_cache else _TextEncoder(tokenizer)
        for batch in batches:
            row_offset = 0
            for ids, lengths in encoder.encode(batch["text"]):
                terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield _pieces(
                    batch["doc_id"][row_offset:], terminated_ids, lengths + 1, capacity
                )
                row_offset += len(lengths)

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", text), tokenize_partition, schema)


def supports_word_caching(tokenizer_json: str) -> bool:
    """Return whether a word's token ids are known to be context-independent, and thus cacheable."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix") == END_OF_WORD_SUFFIX
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": as_binary(ids, piece_lengths),
        }
    )


class _TextEncoder:
    """Passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each chunk of texts."""
        for chunk in iter_slices(texts):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                TOKEN_ID_DTYPE,
            )
            yield ids, np.array([len(encoding) for encoding in encodings], np.int64)


class _WordEncoder:
    """Encodes each distinct word once and assembles texts from the cached token ids.

    Most words are a stem of Latin letters with optional trailing punctuation. Such a stem only needs
    lowercasing before it is passed to the tokenizer's model, so all its variants share one cache
    entry. Everything else goes through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, token_id in tokenizer.get_vocab().items():
            self.ends_word[token_id] = token.endswith(END_OF_WORD_SUFFIX)
        self.stems = _TokenCache()
        self.others = _TokenCache()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each chunk of texts."""
        for lookup_batch in iter_slices(texts, LOOKUP_BYTES):
            word_lists = pc.ascii_split_whitespace(lookup_batch)
            words = word_lists.flatten().dictionary_encode()
            offsets = word_lists.offsets.to_numpy()
            ids_by_word = self._encode_words(words.dictionary)
            for chunk in iter_slices(lookup_batch):
                chunk_offsets = offsets[: len(chunk) + 1]
                offsets = offsets[len(chunk) :]
                chunk_ids = ids_by_word.take(
                    words.indices[chunk_offsets[0] : chunk_offsets[-1]]
                )
                data, byte_offsets = get_bytes_and_offsets(chunk_ids)
                yield data.view(TOKEN_ID_DTYPE), np.diff(
                    byte_offsets[chunk_offsets - chunk_offsets[0]]
                ) // TOKEN_ID_DTYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_latin = pc.equal(pc.utf8_ltrim(stems, LATIN_LETTERS), "")
        lowercase_stems = pc.utf8_lower(pc.if_else(is_latin, stems, ""))
        remainders = pc.if_else(is_latin, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        stem_ids = self.stems.ids_of(lowercase_stems, self._encode_stems)
        remainder_ids = self.others.ids_of(remainders, self._encode_others)
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"")

    def _encode_stems(self, stems: list[str]) -> pa.Array:
        [encoding] = self.bare.encode_batch_fast(
            [stems], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return as_binary(ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))

    def _encode_others(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return as_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), lengths)


class _TokenCache:
    """Bounded cache mapping strings to their token ids."""

    def __init__(self) -> None:
        self.strings = pa.array([""])
        self.ids = pa.array([b""])

    def ids_of(
        self, strings: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return each string's token ids as one binary value, encoding only cache misses."""
        num_cached = min(len(self.strings), REMEMBERED_WORDS)
        dict_array = pa.concat_arrays(
            [self.strings[:num_cached], strings.cast("string")]
        ).dictionary_encode()
        self.strings = dict_array.dictionary
        misses = self.strings[num_cached:].to_numpy(zero_copy_only=False)
        new_ids = (encode(list(batch)) for batch in batched(misses, WORDS_PER_CALL))
        self.ids = pa.concat_arrays([self.ids[:num_cached], *new_ids])
        return self.ids.take(dict_array.indices[num_cached:])
