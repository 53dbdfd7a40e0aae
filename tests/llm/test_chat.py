"""Logged chats, made up for these tests."""

from metricweave.llm.chat import render_chats

LOG = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "<|end|> bye"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "<|end|> bye"),
    (4, 0, "user", "hi"), (4, 1, "assistant", "hey"), (4, 1, "assistant", "hey"),
    (5, None, None, None), (None, 0, "user", "lost"),
]


def test_only_whole_conversations_stay(spark):
    turns = spark.createDataFrame([(*row, "x", 1) for row in LOG], "conv_id long, turn int, role string, text string, digest string, place int")
    found = {r["conv_id"]: r for r in render_chats(turns).collect()}
    assert set(found) == {2, 4, 5, None}
    assert found[2]["text"] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\n<\\|end|> bye\n<|end|>\n"
    assert found[4]["n_turns"] == 2 and found[5]["text"] == "<|unknown|>\n\n<|end|>\n"
    assert render_chats(turns.where("false")).count() == 0
