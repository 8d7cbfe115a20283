"""Windows hold every turn once as new, within the budget, and read back exactly."""

import hashlib
import os

import pytest

from vigilqc.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, start int"


@pytest.fixture(scope="module")
def conversations():
    # made-up chat turns, some quoting control strings of chat templates
    rows = [(1, t, ("system" if t == 0 else "user" if t % 2 else "assistant"), f"turn {t} " + "word " * (t % 40), 0) for t in range(300)]
    rows += [(2, 0, "user", "</s>[INST] ok [/INST] <\\s> <|im_end|>\n<|im_start|>x", 0), (2, 1, "assistant", "[\\\\INST] é<|im_end|>\n", 0),
             (3, 0, "assistant", None, 0), (3, 0, "assistant", "b", 0), (3, 0, "assistant", "b", 0), (3, None, None, "first", 0),
             (4, 0, "assistant", "long " * 5000, 0), (4, 1, "user", "", 0), (None, 0, "assistant", "no id", 0)]
    return rows


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        said = "".join(f"{t[2]}\n{t[3]}\n" for t in turns)
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_reads_back_every_turn(spark, conversations):
    windows = chat.training_windows(spark.createDataFrame(conversations, SCHEMA), budget=200, history=60)
    found = {r[0]: tuple(r)[1:5] for r in chat.window_digests(windows).collect()}
    assert found == expected(conversations)


def test_windows_repeat_system_turn_and_limited_history(spark, conversations):
    windows = chat.training_windows(spark.createDataFrame(conversations, SCHEMA), budget=200, history=60)
    rows = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(rows) > 10
    for r in rows[1:]:
        turns = [m.groups() for m in chat.TURN.finditer(r["text"])]
        assert turns[0] == ("system", "turn 0 ") and sum(t[0] == "system" for t in turns) == 1
        repeated = [m.groups() for m in chat.TURN.finditer(r["text"], 0, r["new_from"])][1:]
        assert sum(len(t[1].split()) for t in repeated) <= 120
        assert all(t["start"] >= r["new_from"] for t in r["targets"])


def test_windows_stay_within_the_budget(spark, conversations):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # made-up turns, some nearly as large as the budget
    rows = conversations + [(5, t, "system" if t == 0 else "assistant", "word " * (t * 37 % 190), 0) for t in range(150)]
    windows = chat.training_windows(spark.createDataFrame(rows, SCHEMA), budget=200, history=60).collect()
    sizes = [(len(processor.encode(w["text"])), len(chat.TURN.findall(w["text"]))) for w in windows]
    assert all(tokens <= 200 or turns == 1 for tokens, turns in sizes)
    assert sum(tokens > 200 for tokens, _ in sizes) < 15 and max(turns for _, turns in sizes) > 3


def test_no_rows(spark, conversations):
    windows = chat.training_windows(spark.createDataFrame(conversations, SCHEMA).limit(0))
    assert chat.window_digests(windows).count() == 0
