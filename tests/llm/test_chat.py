"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

from skyledger.llm import chat
from tests.llm.corpora import table


def make_text_turns(spark, rows):
    turns_df = table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )
    clashing_columns = dict.fromkeys(
        ["parts", "segment", "start", "formatted"], F.lit("extra")
    )
    return chat.with_text_parts(turns_df.withColumns(clashing_columns))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_typed_parts_become_ordered_placeholders_and_attachments(spark):
    question = [
        {"type": "text", "text": "é <|image|>?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [{"type": "image"}, {"text": "A cat.", "tokens": 9}, {"type": "video"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    schema = f"conv_id int, turn int, role string, parts array<{chat.PART_SCHEMA}>"
    turns_df = spark.createDataFrame(rows, schema)
    (row,) = chat.format_conversations(turns_df).collect()

    assert row.formatted == (
        "<|turn|>user<|body|>é <\\|image|>?\n<|image|>\n<|audio|>\n<|document|></s>"
        "<|turn|>assistant<|body|><|image|>\nA cat.\n<|unknown|></s>"
        "<|turn|>user<|body|></s>"
    )
    assert [
        (row.formatted[a.start : a.start + 5], *a[1:]) for a in row.attachments
    ] == [
        ("<|ima", "image", "a.png", 6),
        ("<|aud", "audio", "b.wav", 51),
        ("<|doc", "document", "c.pdf", 1200),
        ("<|ima", "image", None, 1),
        ("<|unk", "video", None, 1),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["A cat."]
    assert row.n_tokens == (7 + 6 + 51 + 1200) + (1 + 9 + 1) + 3 * 4 + 5


def test_markers_in_text_and_role_are_escaped_and_round_trip(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "/s>",
        "turn|>",
        "[",
        "INST]",
        "<|body|>",
        "</s>",
        "😀\n",
        "",
    ]
    texts = sorted(set(map("".join, itertools.product(fragments, repeat=3))))
    rows = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    formatted_df = chat.format_conversations(make_text_turns(spark, rows)).select(
        "conv_id",
        "formatted",
        chat.parse_turns("formatted"),
        chat.extract_trained_text("formatted", "loss_spans"),
    )
    assert formatted_df.count() == len(texts)
    for conv_id, formatted_text, turns, trained_text in formatted_df.collect():
        text = texts[conv_id]
        assert (
            list(map(tuple, turns)) == [(text, text), ("assistant", text)]
            and trained_text == text
        )
        assert [
            formatted_text.count(marker) for marker in ("<|", "</s>", "[INST]")
        ] == [4, 2, 0]


def test_handles_edge_case_turns_and_long_conversations(spark):
    long_text = "long " * 100_000
    turns = [(n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(-2, 9)]
    turns += [
        (9, None, "no role"),
        (9, "assistant", None),
        *[(9, "assistant", long_text)] * 2,
    ]
    turns += [(None, "user", "last")]
    rows = [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(turns)]
    segments_df = chat.format_conversations(
        make_text_turns(spark, rows), segment_turns=4
    )
    assert segments_df.count() == 2 * 5

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    trained_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    assert {row[:5] for row in chat.conversation_digests(segments_df).collect()} == {
        (
            conv_id,
            len(turns),
            sha256(transcript),
            len(trained_text),
            sha256(trained_text),
        )
        for conv_id in (None, 5)
    }


def test_splits_skewed_turn_number_into_ordered_segments(spark, as_if_huge):
    texts = sorted([f"reply {n}" for n in range(30)] + ["same"] * 20)
    rows = [
        (conv_id, 0, "assistant", text)
        for conv_id in (None, 5)
        for text in reversed(texts)
    ]
    turns_df = make_text_turns(spark, [*rows, (3, 0, "assistant", "alone")])
    segments_df = chat.format_conversations(turns_df, segment_turns=4)

    sizes = segments_df.select(
        "conv_id", "overflow", F.size(chat.parse_turns("formatted"))
    ).collect()
    expected_splits = {
        (conv_id, *segment)
        for conv_id in (None, 5)
        for segment in enumerate([8] * 6 + [2])
    }
    assert set(map(tuple, sizes)) == expected_splits | {(3, 0, 1)}
    digests = dict(
        chat.conversation_digests(segments_df)
        .select("conv_id", "loss_sha256")
        .collect()
    )
    assert digests == dict.fromkeys((None, 5), sha256("".join(texts))) | {
        3: sha256("alone")
    }


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(make_text_turns(spark, [])).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    formatted_df = chat.format_conversations(
        make_text_turns(spark, [(1, 0, "user", "hi")])
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
