import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundwatch.llm import packing, tokens

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))


@settings(deadline=None, max_examples=300)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t.,'a1é　\x85"), st.characters(codec="utf-8"))))
def test_word_by_word_ids_equal_whole_text_ids(tokenizer, text):
    ids = np.frombuffer(tokens.token_encoder(RANKS)(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["<|endoftext|>", "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext| > <|endoftext|>."])
def test_added_tokens_are_single_ids(tokenizer, text):
    ids = np.frombuffer(tokens.token_encoder(RANKS)(text), "<u4").tolist()
    assert 50256 in ids and ids == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(sizes=st.lists(st.integers(1, 40), min_size=1, max_size=120))
def test_no_bin_overflows_and_few_are_used(sizes):
    bins = packing.pack(np.array(sizes), 40)
    filled = np.bincount(bins, sizes)
    assert filled.max() <= 40 and filled.min() > 0
    assert len(filled) <= 11 / 9 * (sum(sizes) / 40) + max(2, sum(2 * s > 40 for s in sizes))


def test_large_inputs_waste_almost_nothing():
    sizes = np.minimum(2048, np.random.default_rng(3).lognormal(6, 1, 20_000).astype(int) + 1)
    assert packing.pack(sizes, 2048).max() + 1 <= 1.002 * sizes.sum() / 2048 + 1


def test_pieces_restore_the_documents(spark, tokenizer):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["one", "two", "three,", "x.\ny"], k=rng.choice([0, 3, 40, 400])))) for i in range(60)] + [(98, None), (99, ""), (7, "again"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, RANKS, capacity=64).collect()
    spans, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and (p.piece == 0 or p.length == 64)
        spans[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.piece, p.start, bytes(p.ids)))
    for places in spans.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    for key, text in rows:
        if key != 7:
            ids = np.frombuffer(b"".join(b for *_, b in sorted(texts[key])), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [s for _, s, _ in sorted(texts[key])] == list(np.cumsum([0, *(len(b) // 4 for *_, b in sorted(texts[key]))])[:-1])
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
