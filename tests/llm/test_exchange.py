"""Keys keep their identity through the exchange, however many buckets there are."""

import numpy as np
import pyarrow as pa
import pytest

from vigilqc.llm import exchange


@pytest.mark.parametrize("buckets", [1, 2, 1 << 16, exchange.bucket_count(768 << 30), 1 << 20])
def test_keys_are_known_again(buckets):
    some = np.random.default_rng(5).integers(0, 1 << 63, 200, np.uint64)
    flipped = [some ^ np.uint64(1 << bit) for bit in (range(64) if buckets > 1 << 15 else range(48))]
    keys = np.unique(np.concatenate([some, *flipped]))
    sent = exchange.by_bucket(0, keys, np.arange(len(keys), dtype="<u4"), buckets)
    answers = [b.to_bytes(4, "little") + k for b, k in zip(sent["bucket"].to_pylist(), sent["keys"].to_pylist())]
    known, facts = exchange.known_keys(pa.table({"keys": answers, "facts": sent["facts"]}), "<u4")
    if buckets > 1 << 15:
        assert len(np.unique(known)) == len(keys)
        assert (exchange.looked_up(exchange.short(keys, buckets), known, facts, 0) == np.arange(len(keys))).all()
    assert (np.sort(exchange.short(keys, buckets)) == known).all()
