"""Encoding decodes exactly, and chunked giants reach the best score of the whole text."""

import random

import numpy as np
import pytest

from vigilqc.llm import pieces

TEXTS = ["", " ", "Hello world", "  two  spaces ", "tab\tand\nline\r\n", "▁literal▁ ▁", "日本語 \U0001f600 é", "\x00\x7f", "a" * 300]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.model_bytes())


def score(model, ids):
    by_id = {i: s for s, i in model.pieces.values()} | {i: pieces.BYTE_SCORE for i in model.bytes if i not in {v[1] for v in model.pieces.values()}}
    return sum(by_id[i] for i in ids)


@pytest.mark.parametrize("text", TEXTS)
def test_round_trip(model, text):
    assert model.decode(model.encode(" " + text)) == text


@pytest.mark.parametrize("text", [" thin.\nNt", " don't,***", " x²., y", " ('a')%%%", "...né!! ", " été\n\n$$$b_c"])
def test_splitting_words_from_marks_keeps_the_best_score(model, text):
    assert "".join(model.units.findall(text)) == text
    assert score(model, model.encode(text)) == pytest.approx(model.unit(text)[0])


def test_chunks_reach_the_best_score(model):
    rng = random.Random(2)
    for alphabet in ("abcdeinrst ", "abst", " ", "é日 a"):
        text = " " + "".join(rng.choices(alphabet, k=400))
        size = 57
        parts = [(text[i:i + size + model.longest - 1], min(size, len(text) - i)) for i in range(0, len(text), size)]
        matrices = [model.matrix(*p) for p in parts]
        whole = matrices[0]
        for m in matrices[1:]:
            whole = pieces.combined(whole, m)
        states = pieces.border_states(matrices)
        ids = [k for (t, s), i, j in zip(parts, states[:-1], states[1:]) for k in model.encode(t[i:s + j])]
        assert model.decode(ids) == text[1:]
        assert np.isclose(score(model, ids), score(model, model.unit(text)[1])) and np.isclose(whole[0, 0], model.unit(text)[0])


def test_frame_with_giants_and_odd_rows(spark, model):
    rng = random.Random(4)
    giant = " ".join("".join(rng.choices("etaoin", k=rng.randint(1, 9))) for _ in range(3000))
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(50, giant), (50, giant), (None, giant), (51, "x" * 9000), (52, None)]
    found = pieces.encoded(spark.createDataFrame(rows, "doc_id long, text string"), pieces.model_bytes(), chunk_chars=1000).collect()
    assert all(r["exact"] for r in found) and len(found) == len(rows)
    back = sorted(((r["doc_id"], None if r["token_ids"] is None else model.decode(r["token_ids"])) for r in found), key=str)
    assert back == sorted(rows, key=str)
    assert pieces.encoded(spark.createDataFrame(rows, "doc_id long, text string").limit(0), pieces.model_bytes()).count() == 0
