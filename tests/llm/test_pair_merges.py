"""Ids and decoded texts equal those of the tokenizers library."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from vigilqc.llm import pair_merges

ODD = ["", "a", "  ", " \n\n x", "a<|endoftext|>b", "<|endoftext|>", "it's we'll I'M 'S", "\x00\x01­", "日本語テキスト", "👩‍👩‍👧 é",
       "ab" * 20_000, " " * 9_000 + "x", "don't stop " * 3_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choices("abcdethin'sé 1 \n\t日.,-_", k=rng.randint(1, 60))) for _ in range(400)]


@pytest.mark.parametrize("cut", [1 << 20, 37])
def test_ids_and_texts_equal_the_librarys(spark, library, cut):
    merges = pair_merges.PairMerges(pair_merges.tokenizer_file())
    keep, pair_merges.SLICE = pair_merges.SLICE, cut
    try:
        for text, found in zip(texts(), merges.encode(texts()), strict=True):
            ids = library.encode(text, add_special_tokens=False).ids
            assert found == b"".join(i.to_bytes(4, "little") for i in ids)
    finally:
        pair_merges.SLICE = keep


def test_tables_round_trip(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, None, "x"), (3, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    tokenizer = pair_merges.tokenizer_file()
    tokens = pair_merges.encoded(df, tokenizer)
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    order = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(map(tuple, tokens.collect()), key=order) == sorted(expected, key=order)
    assert sorted(map(tuple, pair_merges.decoded(tokens, tokenizer).collect()), key=order) == sorted(((i, t or "") for i, t, _ in rows), key=order)
    assert pair_merges.token_digests(tokens, tokenizer).count() == len(rows)
    assert pair_merges.encoded(df.limit(0), tokenizer).count() == 0


def test_other_tokenizers_are_refused():
    spec = json.loads(pair_merges.tokenizer_file()) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError):
        pair_merges.PairMerges(json.dumps(spec).encode())
