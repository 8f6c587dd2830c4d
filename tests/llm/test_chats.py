"""Chat records of several layouts; all texts are made up for the tests."""

import hashlib
import json

from cellvet.llm.chats import digest_chats, field_paths, format_chats, parse_chat, read_turns

RECORDS = [
    (1, {"messages": [{"role": "user", "content": "Hi <|end|>"}, {"role": "assistant", "content": "a\\b <\\|x|>\n"}]}),
    (2, {"conversations": [{"from": "human", "value": "ça va ?"}, {"from": "gpt", "value": "<|role|>system<|text|>"}]}),
    (3, {"instruction": "Add", "input": "1 2", "output": "3"}),
    (4, {"instruction": "Add", "input": None, "output": ""}),
    (5, {"system": "s", "prompt": "p", "response": 7}),
    (6, {"question": "an undeclared layout"}),
    (7, {"messages": []}),
]
TURNS = {
    1: [("user", "Hi <|end|>"), ("assistant", "a\\b <\\|x|>\n")],
    2: [("user", "ça va ?"), ("assistant", "<|role|>system<|text|>")],
    3: [("user", "Add\n\n1 2"), ("assistant", "3")],
    4: [("user", "Add"), ("assistant", "")],
    5: [("system", "s"), ("user", "p"), ("assistant", "7")],
    6: [], 7: [], 8: [], None: [],
}


def test_layouts_become_turns_and_read_back(spark):
    rows = [(i, 5, json.dumps(r)) for i, r in RECORDS] + [(8, 5, None), (None, 5, "[1, not json")]
    turns = read_turns(spark.createDataFrame(rows, "id long, ROLE int, record string"))  # ROLE clashes with a new column
    assert turns.columns == ["id", "layout", "place", "role", "text"]
    formatted = format_chats(turns, "id", ["place"])
    got = {r.id: r for r in formatted.collect()}
    assert {i: parse_chat(r.formatted) for i, r in got.items()} == TURNS
    for i, r in got.items():
        marked = [r.formatted[s.start : s.stop] for s in r.loss]
        assert len(marked) == sum(role == "assistant" for role, _ in TURNS[i])
    for r in digest_chats(formatted, "id").collect():
        learned = "".join(t for role, t in TURNS[r.id] if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in TURNS[r.id])
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(TURNS[r.id]), len(learned), len(got[r.id].formatted))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (whole, learned))


def test_long_conversations_are_cut_between_turns(spark):
    turns = spark.range(200).selectExpr("id % 2 as chat", "id as at", "if(id % 3 = 0, 'user', 'assistant') as role", "repeat('x', 50) as text")
    whole = {r.chat: r for r in digest_chats(format_chats(turns, "chat", ["at"]), "chat").collect()}
    pieces = format_chats(turns, "chat", ["at"], piece_chars=300)
    assert pieces.count() > 20
    assert {r.chat: r for r in digest_chats(pieces, "chat").collect()} == whole
    assert digest_chats(format_chats(turns.where("false"), "chat", ["at"]), "chat").count() == 0


def test_paths_tell_layouts_apart():
    assert field_paths({"a": [{"b": 1}, {"c": {"d": None}}], "e": [], "f": ["x"]}) == {"a[].b", "a[].c.d", "e[0]", "f[]"}
