"""Test BPE encoding and decoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recoup.llm.backtracking import Merges, WordEncoder
from recoup.llm.bpe import TokenCache, make_batch_encoder, decode, encode, round_trip
from recoup.llm.queries import TOKENIZER_FILE, bpe_round_trip
from recoup.llm.tokenizer_file import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.comparing import index_by_key
from tests.support.tables import create_df, read_rows


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return read_vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def test_backtracking_matches_naive_bpe_for_random_vocabularies():
    rng = random.Random(6)
    for _ in range(200):
        tokens, merges = ["a", "b"], []
        while len(merges) < 12:
            pair = tuple(rng.choices(tokens, k=2))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        merge_ids = [
            tuple(map(tokens.index, (*pair, "".join(pair)))) for pair in merges
        ]
        encode_words = WordEncoder(Merges({0: "a", 1: "b"}, merge_ids))
        expected = {}
        for _ in range(30):
            parts = list(word := "".join(rng.choices(tokens, k=rng.randint(1, 6))))
            while applicable_merges := [
                pair for pair in merges if pair in pairwise(parts)
            ]:
                index = list(pairwise(parts)).index(applicable_merges[0])
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            expected[word] = list(map(tokens.index, parts))
        # Small batches are encoded word by word; large ones use the vectorized path.
        for n_copies in (1, 64):
            assert (
                encode_words([*expected] * n_copies).to_pylist()
                == [*expected.values()] * n_copies
            )


def test_edge_case_texts_match_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    rng = random.Random(6)
    parts = [*"  \n\t\xa0 \x1c\x85'sSΣßİǅ1½!?é́😀語", "'ll", "the", "</w>"]
    parts += ["<|startoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>", *"Ɤ᷹가"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    actual = index_by_key(
        decode(encode(docs_df, vocabulary), vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
    )
    assert (
        index_by_key(round_trip(docs_df, vocabulary), "doc_id", "token_ids", "decoded")
        == actual
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id] == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        ), repr(text)


def test_first_two_unicode_planes_match_reference_tokenizer(both):
    vocabulary, tokenizer = both
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"A{character}b {character}!" for character in characters]
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    actual = make_batch_encoder(vocabulary)(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_decode_handles_null_and_invalid_token_ids(spark, both):
    vocabulary, tokenizer = both
    id_lists = [None, [], [64, None, -1, 10**6, 65], [127, 64, 222]]
    tokens_df = create_df(
        spark, "n int, token_ids array<int>", list(enumerate(id_lists))
    )
    expected = ["", "", tokenizer.decode([64, 65]), tokenizer.decode([127, 64, 222])]
    assert index_by_key(decode(tokens_df, vocabulary), "n", "decoded") == dict(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        read_vocabulary(str(tmp_path / "other.json"))


def test_full_cache_evicts_newest_words_and_keeps_pinned_entries():
    encoder_calls = []

    def encode_as_lengths(words):
        encoder_calls.append(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = TokenCache(encode_as_lengths, {b"end": [0, 0]}, capacity=30)
    long_word = b"x" * 40
    batch = pa.array([[b"a", b"end"], [], [b"bb", long_word, b"a"]])
    for _ in range(2):
        assert cache.joined_ids(batch).to_pylist() == [[1, 0, 0], [], [2, 40, 1]]
    assert encoder_calls == [[b"a", b"bb", long_word], [b"bb", long_word]]


def test_round_trip_query_hashes_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = {}
    for row in read_rows(small_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected[row["doc_id"]] = (len(ids), *digests)
    result_df = bpe_round_trip(spark, small_dir)
    assert (
        index_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
