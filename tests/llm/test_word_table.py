import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundwatch.llm import word_table

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
ODD = [
    None, "", " ", "   ", "\n", "a  b", "end.\n\n Next, (one) x_. 3.5!", "tab\t and\x85nel\xa0 nbsp 　 wide", "x \x1c y", "nul\0 in it",
    "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>\n b ", "<|endoftext| > <|endoftext|>.", "don't we'll", "日本語 テキスト。", "👩‍👩‍👧 ok?", "word " * 30_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))


@settings(deadline=None, max_examples=500)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t.,'a1é　\x85\x1c_?"), st.characters(codec="utf-8"))))
def test_words_encode_apart_as_they_do_together(tokenizer, text):
    words = word_table.WordCutter(["<|endoftext|>"])(text)
    stems = [part for w in words for part in ((w[:-1], w[-1]) if word_table._stem(w) != w else (w,))]
    assert "".join(stems) == text
    assert [i for w in stems for i in tokenizer.encode(w, add_special_tokens=False).ids] == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("group_bytes", [32_000_000, 20_000])
def test_ids_and_texts_equal_the_tokenizer(spark, tokenizer, group_bytes):
    texts = [*ODD, *ODD[:8]]
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, `group` string")
    found = word_table.decode_documents(word_table.encode_documents(docs, RANKS, group_bytes=group_bytes), RANKS).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    expected = [(i // 2, x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)]
    assert sorted((r["doc_id"], r["ids"], r["text"]) for r in found) == sorted(expected)


def test_decoding_odd_ids(spark, tokenizer):
    part = tokenizer.encode("é", add_special_tokens=False).ids + tokenizer.encode("👩", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(part,), (None,), ([],), ([5, None, -3, 10**6, 6],)], "ids array<int>")
    texts = [r["text"] for r in word_table.decode_documents(rows, RANKS).collect()]
    assert texts == [tokenizer.decode(part), None, "", tokenizer.decode([5, 6])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_table.decode_documents(word_table.encode_documents(docs, RANKS), RANKS).count() == 0
