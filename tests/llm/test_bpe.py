import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import collect_columns
from tollcast.llm import bpe
from tollcast.llm.tokenizer_files import resolve_tokenizer_path

FRAGMENTS = [
    "'",
    "s",
    "l",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    " ",
    "the",
    "7",
    "!",
    "é",
    "漢",
    "🙂",
    "<|",
    "<|endoftext|>",
]

TEXT_STRATEGY = st.one_of(
    st.text(max_size=40), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary(byte_bpe):
    return bpe.read_vocabulary(byte_bpe)


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(str(byte_bpe))


def stream(vocabulary, text, chunk_size):
    """Encode `text` in chunks of `chunk_size` bytes and return the token ids and the peak encoder state size."""
    encoder = bpe.Encoder(vocabulary)
    data = text.encode()
    encoded_chunks = []
    max_state_size = 0
    for start in range(0, len(data), chunk_size):
        encoded_chunks.append(encoder.feed(data[start : start + chunk_size]))
        max_state_size = max(max_state_size, encoder.state_size)
    encoded_chunks.append(encoder.feed(b"", last=True))
    assert encoder.state_size == 0
    return np.frombuffer(b"".join(encoded_chunks), np.int32).tolist(), max_state_size


def test_encoding_matches_reference_for_any_chunk_size(vocabulary, library):
    @settings(max_examples=1500, deadline=None)
    @given(TEXT_STRATEGY, st.integers(1, 20))
    def check(text, chunk_size):
        assert (
            stream(vocabulary, text, chunk_size)[0]
            == library.encode(text, add_special_tokens=False).ids
        )

    check()


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=", " ", "\n ", "0123456789", "ÃÂ", "'.s"]
)
def test_encoder_state_is_bounded_for_very_long_words(vocabulary, library, alphabet):
    text = "".join(random.Random(alphabet).choices(alphabet, k=30_000)) + " end"
    ids, max_state_size = stream(vocabulary, text, 97)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert max_state_size <= 3 * vocabulary.lookahead + 16


def test_encoding_matches_reference_for_recent_unicode_characters(vocabulary, library):
    text = "".join(
        f"{chr(code_point)}'s 1"
        for code_point in range(0, 0x34000, 23)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        stream(vocabulary, text, 1000)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_bound_covers_longest_merge_chain():
    assert bpe.compute_lookahead_bound([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    # With these merges, "abc" tokenizes as [a, bc] but "abcd" tokenizes as [ab, cd].
    assert bpe.compute_lookahead_bound([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    with pytest.raises(ValueError, match="before the rule"):
        bpe.compute_lookahead_bound([("ab", "c"), ("a", "b")])


def test_encoding_matches_reference_when_merges_need_full_lookahead(byte_bpe, tmp_path):
    letters = "abcdefghijklmnopqrstuvwxyz"
    config = json.loads(byte_bpe.read_text("utf-8"))
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + [
        "".join(rule) for rule in merges
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (path := tmp_path / "chain.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    rng = random.Random(0)
    text = "".join(letters[: rng.randint(24, 26)] for _ in range(400))
    assert (
        stream(bpe.read_vocabulary(path), text, 5)[0]
        == Tokenizer.from_file(str(path)).encode(text).ids
    )


def test_incremental_decoding_matches_reference(vocabulary, library):
    decoder = bpe.Decoder(vocabulary.spellings)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300)), max_size=12)
    )
    def check(ids):
        text = "".join(
            decoder.feed(np.array([token_id])) for token_id in ids
        ) + decoder.feed(np.zeros(0, int), last=True)
        assert text == library.decode(ids, skip_special_tokens=False)

    check()


def test_documents_match_reference_and_round_trip(
    vocabulary, library, sample_docs, odd_docs
):
    docs = sample_docs.select("text").union(odd_docs.select("text"))
    rows = collect_columns(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        "text",
        "token_ids",
        "decoded",
    )
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )


def test_decode_skips_null_and_unknown_ids(vocabulary, frame):
    ids_df = frame(
        [(1, None), (2, [64, None, 99_999, -1, 65]), (3, [])],
        "row long, token_ids array<int>",
    )
    assert dict(collect_columns(bpe.decode(ids_df, vocabulary), "row", "decoded")) == {
        1: "",
        2: "ab",
        3: "",
    }


def test_rejects_non_byte_level_bpe():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))
