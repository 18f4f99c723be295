"""Encode text to token ids and decode it back, matching the ``tokenizers`` library exactly."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from recoup.llm.backtracking import WordEncoder
from recoup.llm.batches import limit_arrow_batch_size
from recoup.llm.rows import pack_columns, unpack_with_struct, text_or_empty
from recoup.llm.tokenizer_file import (
    ASCII_WORDS,
    WORD_END_SHIFT,
    Vocabulary,
    make_pre_tokenizer,
)

# Safe split point: no pre-token spans a visible character and the space that follows it.
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")

# Never valid in UTF-8, so this prefix distinguishes a special token from an identical pre-token.
_SPECIAL = b"\xff"

# Maximum size of the keys that a token cache retains between batches.
_TOKEN_CACHE_BYTES = 4 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` int array column, without truncation, padding or extra tokens.

    Special tokens that appear in the text map to their ids. Null or empty text yields no tokens.
    Does not trigger a shuffle.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_batch_encoder(vocabulary), batches)

    return limit_arrow_batch_size(docs).withColumn(
        "token_ids", encode_udf(text_or_empty().cast("binary"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    A null or empty array yields an empty string, and null or unknown ids are skipped. Invalid
    UTF-8 is replaced with U+FFFD. If the vocabulary has no decoder, tokens are emitted as they
    appear in the tokenizer file, separated by spaces.
    """
    offset_table = build_offset_table(vocabulary)
    separator = vocabulary.separator

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, offset_table, separator)

    return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset_table = build_offset_table(vocabulary)
        for ids in map(make_batch_encoder(vocabulary), batches):
            decoded = decode_batch(ids, offset_table, vocabulary.separator)
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    text = coalesce("row.text", lit("")).cast("binary")
    return unpack_with_struct(
        pack_columns(limit_arrow_batch_size(docs)), round_trip_udf(text)
    )


def make_batch_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    """Return a caching encoder that maps an array of non-null UTF-8 texts to token ids.

    Texts are split on whitespace into chunks. Only uncached chunks are normalised and
    pre-tokenized, and only uncached pre-tokens are passed to the BPE encoder.
    """
    encode_words = WordEncoder(vocabulary.merges)
    pre_tokenize = make_pre_tokenizer(vocabulary)
    special_tokens = vocabulary.special
    bare_words = vocabulary.bare_words
    special_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special = re.compile(f"({special_pattern})").split
    has_special = re.compile(special_pattern.encode()).search
    list_type = pa.list_(pa.binary())

    def to_symbols(pre_token: bytes) -> str:
        symbols = pre_token.decode("latin-1")
        return (
            symbols[:-1] + chr(pre_token[-1] + WORD_END_SHIFT)
            if bare_words
            else symbols
        )

    def split_chunk(chunk: bytes) -> list[bytes | str]:
        if bare_words and chunk.isascii() and not has_special(chunk):
            return (
                [chunk.lower()]
                if chunk.isalpha()
                else ASCII_WORDS.findall(chunk.lower())
            )
        pre_tokens = []
        for part in split_on_special(chunk.decode(errors="replace")):
            pre_tokens += (
                [_SPECIAL + part.encode()]
                if part in special_tokens
                else pre_tokenize(part)
            )
        return pre_tokens

    def split_into_chunks(texts: pa.Array) -> pa.ListArray:
        if bare_words:
            return pc.ascii_split_whitespace(
                texts.cast(pa.binary()).view(pa.string())
            ).view(list_type)
        return pa.array(map(_BEFORE_SPACE.split, texts.to_pylist()), list_type)

    special_ids = {
        _SPECIAL + token.encode(): [token_id]
        for token, token_id in special_tokens.items()
    }
    pre_token_cache = TokenCache(
        lambda misses: encode_words(list(map(to_symbols, misses))), special_ids
    )
    chunk_cache = TokenCache(
        lambda misses: pre_token_cache.joined_ids(
            pa.array(map(split_chunk, misses), list_type)
        ),
        {},
    )
    return lambda texts: chunk_cache.joined_ids(split_into_chunks(texts))


class TokenCache:
    """Cache of token ids by byte string. Keeps ``pinned`` entries and calls ``encode`` on misses.

    Above ``capacity`` bytes it evicts the newest half, since common words tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], pa.ListArray],
        pinned: Mapping[bytes, list[int]],
        capacity: int = _TOKEN_CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._n_fixed = len(pinned)
        self._capacity = capacity
        self._words = pa.array(pinned.keys(), pa.binary())
        self._ids = pa.array(pinned.values(), pa.list_(pa.int32()))

    def joined_ids(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of byte strings."""
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        words = dict_encoded.dictionary
        ids = pa.concat_arrays(
            [self._ids, self._encode(words[n_cached:].to_numpy(False).tolist())]
        )
        batch_ids = ids.take(dict_encoded.indices[n_cached:])
        while words.nbytes > self._capacity and len(words) > self._n_fixed:
            words = words[: max(len(words) // 2, self._n_fixed)]
        self._words, self._ids = words, ids[: len(words)]
        return pa.ListArray.from_arrays(
            batch_ids.offsets.take(word_lists.offsets), batch_ids.values
        )


def build_offset_table(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Pack the bytes of all tokens into one buffer, with a start offset for each token id."""
    offsets = np.cumsum([0, *map(len, vocabulary.spellings)], dtype=np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(b"".join(vocabulary.spellings)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(vocabulary.spellings), buffers)


def decode_batch(
    ids: pa.ListArray, offset_table: pa.BinaryArray, separator: bytes
) -> pa.StringArray:
    """Look up a batch of token ids in the offset table and concatenate the tokens of each row."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < len(offset_table))
    row_offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    row_offsets -= np.searchsorted(np.flatnonzero(~is_valid), row_offsets)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(row_offsets, offset_table.take(flat_ids[is_valid])),
        separator,
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
