"""Chat formatting: what is written reads back as it was, whatever the texts hold."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from releasewatch.llm import chat

PARTS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<", "|", "\\", "\n", "p", "é", "<|x|>"]),
                 max_size=8).map("".join)


@given(PARTS, PARTS)
def test_every_turn_survives_the_round_trip(role, text):
    formatted, start, end = chat.format_turn(role, text)
    assert chat.read_turn(formatted) == (role, text)
    assert chat.unescape(formatted[start:end]) == text
    assert formatted.count("<|im_end|>") == 1 and formatted.count("<|im_start|>") == 1


def test_plain_text_is_written_as_it_is():
    assert chat.format_turn("user", "a < b | c")[0] == "<|im_start|>user\na < b | c<|im_end|>\n"


def test_digests_of_odd_conversations(spark):
    # Made-up turns: out of order, with nulls, repeated, and one that imitates the template.
    rows = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user"), (1, 1, "user", "hi"), (2, 1, None, None),
            (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (None, 1, "assistant", "é" * 40000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string") \
        .selectExpr("*", "'x' AS formatted", "7 AS loss_start")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    groups = {}
    for conv, _, role, text in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == groups.keys()
    for conv, turns in groups.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.format_turns(frame.limit(0))).count() == 0
