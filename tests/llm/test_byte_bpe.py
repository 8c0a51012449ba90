"""Byte-level BPE against the encoder run on whole texts, and decoding as an exact round trip."""

import random

import pytest
import tiktoken

from viewpulse.llm import byte_bpe

PARTS = ["word", "Word's", " we're", "'", "'s", " ", "  ", "\n", " \n\n", "\t", "12", "345", "...", "!'re", "été", "你好", "\U0001f600",
         "\u0085", "　", "<|endoftext|>", "՘", "\U0003134a", "̀", "x" * 90]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_tokenizer()


@pytest.fixture(scope="module")
def whole(tokenizer):
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=tokenizer.ranks, special_tokens={})


def texts(n):
    rng = random.Random(4)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 80))) for _ in range(n)]
    return [*made, "", None, "a" * 3000, " " * 700 + "b", "''" * 200 + "re", "\n" * 300 + "x", "word " * 400, "1" * 900 + "'s" * 300]


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 10), (7, 3), (200, 64), (byte_bpe.CHUNK, byte_bpe.OVERLAP)])
def test_ids_equal_those_of_whole_texts(spark, tokenizer, whole, chunk, overlap):
    rows = [(i, t, "x") for i, t in enumerate(texts(150))]
    docs = spark.createDataFrame([*rows, rows[3], (None, "the same text, without an id", "x")], "doc_id long, text string, _text string")
    found = byte_bpe.encode_texts(docs, tokenizer, chunk=chunk, overlap=overlap)
    assert found.columns == [*docs.columns, "token_ids"]
    found = found.withColumn("bytes", byte_bpe.decode_ids("token_ids", tokenizer)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        assert r.token_ids == whole.encode_ordinary(r.text or ""), r.text
        assert bytes(r.bytes) == (r.text or "").encode() and r._text == "x"


def test_characters_are_classed_as_the_encoder_does(tokenizer, whole):
    for start in range(0x80, 0x110000, 97):
        if not 0xD800 <= start < 0xE000:
            text = f"a{chr(start)}b 1{chr(start)}2 !{chr(start)}?"
            assert tokenizer.encode(text, tokenizer.boundaries(text)).tolist() == whole.encode_ordinary(text)


def test_no_rows(spark, tokenizer):
    assert byte_bpe.encode_texts(spark.createDataFrame([], "text string"), tokenizer).count() == 0
