import json
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, generate_text, collect_columns
from tollcast.llm import token_counts
from tollcast.llm.token_counts import TokenCountCache
from tollcast.llm.tokenizer_files import resolve_tokenizer_path

pytestmark = pytest.mark.usefixtures("spark")


def load_reference_encoder(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def count_tokens_locally(path, texts):
    count_tokens = token_counts._counting_udf("tokenizers", path.read_bytes()).func
    return next(count_tokens(iter([pa.array(texts)]))).to_pylist()


def test_shared_cache_isolates_counts_per_tokenizer(spark, odd_docs, tmp_path):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        cache = TokenCountCache(spark, str(tmp_path), resolve_tokenizer_path(name))
        rows, encode = collect_columns(
            cache.count_tokens(odd_docs), "text", "n_tokens"
        ), load_reference_encoder(resolve_tokenizer_path(name))
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert [count for _, count in rows] == [
            len(encode(text or "")) for text, _ in rows
        ]
        assert cache.entries().count() == len({row[1] or "" for row in EDGE_CASE_ROWS})


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, documents, byte_bpe, tmp_path, monkeypatch
):
    TokenCountCache(spark, str(tmp_path), byte_bpe).count_tokens(
        documents(["one two", "one two", "three"])
    )
    # Stub the UDF to return 99 so that cache misses can be distinguished from cache hits.
    monkeypatch.setattr(token_counts, "_counting_udf", lambda *_: lambda _: F.lit(99))
    cache = TokenCountCache(spark, str(tmp_path), byte_bpe)
    docs = documents(["new", "one two", "new", "three"])
    for _ in range(2):
        assert dict(
            collect_columns(cache.count_tokens(docs), "doc_id", "n_tokens")
        ) == {0: 99, 1: 2, 2: 99, 3: 1}
        assert cache.entries().count() == 3
        assert len(list(tmp_path.glob("*/load=*"))) == 2


def test_cache_is_keyed_by_normalised_text(spark, documents, byte_bpe, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), byte_bpe, normalise=F.trim)
    assert collect_columns(
        cache.count_tokens(documents(["one two", "  one two "])), "n_tokens"
    ) == [(2,), (2,)]
    assert cache.entries().count() == 1


def test_repeated_word_is_tokenized_once_per_task(byte_bpe, monkeypatch):
    tokenizer = Mock(wraps=Tokenizer.from_file(str(byte_bpe)))
    monkeypatch.setattr(
        token_counts, "Tokenizer", Mock(from_buffer=lambda _: tokenizer)
    )
    assert count_tokens_locally(byte_bpe, ["one two two", "one two", ""]) == [3, 2, 0]
    assert tokenizer.model.tokenize.call_count == 2
    tokenizer.encode_batch_fast.assert_not_called()


def test_piece_cache_is_bounded_and_skips_long_pieces(byte_bpe, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 2)
    piece_cache = token_counts._PieceTokenCountCache(Tokenizer.from_file(str(byte_bpe)))
    encode = load_reference_encoder(byte_bpe)
    pieces = ["ab" * 100, "one", " two", *generate_text(0, 50).split()] * 2
    assert [piece_cache[piece] for piece in pieces] == [
        len(encode(piece)) for piece in pieces
    ]
    assert list(piece_cache) == ["one", " two"]


def test_piecewise_counts_match_reference_encoder_on_edge_cases(byte_bpe):
    # Synthetic fragments, deliberately combined at random to fuzz the token counter.
    fragments = [
        *" \n\r\t\x00\x1c\x85\xa0\u3000\u0301'a1²é漢🙂𝐀!",
        "  ",
        "'s",
        "'LL",
        "<|",
        "<|endoftext|>",
        " word",
    ]
    rng = random.Random(0)
    encode = load_reference_encoder(byte_bpe)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [row[1] or "" for row in EDGE_CASE_ROWS]
    assert count_tokens_locally(byte_bpe, texts) == [
        len(encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("settings", "added"),
    [
        ({"normalizer": {"type": "Lowercase"}}, []),
        (
            {
                "pre_tokenizer": {
                    "type": "ByteLevel",
                    "add_prefix_space": True,
                    "trim_offsets": True,
                }
            },
            [],
        ),
        ({}, [AddedToken("<mask>", lstrip=True, normalized=False)]),
        ({}, [AddedToken("one <|", normalized=True)]),
        ({}, [AddedToken("one <|", normalized=False)]),
    ],
)
def test_respects_settings_that_affect_pre_tokenization(
    byte_bpe, tmp_path, settings, added
):
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(byte_bpe.read_bytes()) | settings)
    )
    tokenizer.add_tokens(added)
    path = tmp_path / "changed.json"
    texts = ["Cholera REPORTS", "one   <mask>", "one <|endoftext|>"]
    tokenizer.save(str(path))
    encode = load_reference_encoder(path)
    assert count_tokens_locally(path, texts) == [len(encode(text)) for text in texts]


def test_rejects_unsupported_tokenizer_format(spark, tmp_path):
    with pytest.raises(ValueError, match="neither"):
        TokenCountCache(
            spark, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.tiktoken")
        )
