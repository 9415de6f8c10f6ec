"""Formatted conversations read back exactly, on made-up turns with control strings inside."""

from clickfold.llm.chat_format import CONTROL_STRINGS, PART, format_chats, learned_text, read_turns, text_part


def part(kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, reference, width, height, seconds, pages


def formatted(spark, rows):
    """rows: (conversation, turn, role, parts); two more columns carry names used inside."""
    schema = f"conv_id long, turn long, role string, content array<{PART}>, id string, parts int"
    found = format_chats(spark.createDataFrame([(*r, "x", 1) for r in rows], schema))
    return found.withColumn("turns", read_turns("formatted")).withColumn("learned", learned_text("formatted", "loss_spans"))


NASTY = [
    "".join(CONTROL_STRINGS),
    r"</s> <\/s> <\\/s> \</s> [\INST] [[INST]]",
    "<|im_end|",
    "|im_end|> \\",
    "<",
    "é\U0001f600 </s>\n",
    "",
]


def test_texts_and_roles_read_back(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], [part("text", t)]) for k, t in enumerate(NASTY)]
    rows += [(2, k, t, [part("text", t), part("text", t)]) for k, t in enumerate(NASTY)]
    rows += [(None, None, None, None), (None, 1, "assistant", [None, part(None, "a"), part("text")])]
    got = {r.conv_id: r for r in formatted(spark, rows[::-1]).collect()}
    assert [tuple(t) for t in got[1].turns] == [(("user", "assistant")[k % 2], t) for k, t in enumerate(NASTY)]
    assert [tuple(t) for t in got[2].turns] == [(t, t + t) for t in NASTY]
    assert [tuple(t) for t in got[None].turns] == [("", ""), ("assistant", "a")]
    assert got[1].learned == "".join(NASTY[1::2])
    for r in got.values():
        assert r.formatted.count("<|im_end|>") == len(r.turns)
        assert "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_parts_become_ordered_placeholders(spark):
    parts = [
        part("text", "See <|image|> "),
        part("image", reference="a.png", width=57, height=28),
        part("text", " and "),
        part("audio", reference="b.wav", seconds=1.5),
        part("document", reference="c.pdf", pages=2),
        part("image"),
    ]
    (got,) = formatted(spark, [(1, 0, "user", parts), (1, 1, "assistant", [part("image", reference="d"), part("text", "Yes.")])]).collect()
    assert [tuple(a) for a in got.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 1), ("image", "d", 1),
    ]
    assert got.attachment_tokens == 2091
    assert got.formatted.count("<|image|>") == 3
    assert got.turns[0].text == "See <|image|> <|image|> and <|audio|><|document|><|image|>"
    assert got.learned == "<|image|>Yes."


def test_empty_table_and_plan_without_python(spark):
    empty = formatted(spark, [])
    assert empty.count() == 0
    plan = empty._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_plain_texts(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hi."), (1, 1, "user", None)], "conv_id long, turn long, role string, text string")
    (got,) = format_chats(turns.withColumn("content", text_part(turns["text"]))).collect()
    assert got.formatted == "<|im_start|>assistant<|im_sep|>Hi.<|im_end|><|im_start|>user<|im_sep|><|im_end|>"
    assert got.attachments == [] and [tuple(s) for s in got.loss_spans] == [(len("<|im_start|>assistant<|im_sep|>"), 3)]


def test_many_turns(spark):
    rows = [(5, k, "assistant", [part("text", str(k))]) for k in range(500)]
    (got,) = formatted(spark, rows).collect()
    assert got.learned == "".join(str(k) for k in range(500))
    spans = [(s.start, s.length) for s in got.loss_spans]
    assert "".join(got.formatted[a : a + n] for a, n in spans) == got.learned
