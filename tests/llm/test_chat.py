"""Tests for reply tree path selection and chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from studytrail.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from studytrail.llm.reply_trees import select_best_paths, link_turns
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT

MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_branch_paths(spark, messages, max_branches):
    """Map each (conv_id, branch) to its message ids, given (conv_id, id, parent, score) tuples."""
    rows = [(*ids, "user", "hi", score) for *ids, score in messages]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        {"node": F.lit(0), "depth": F.lit(0)}
    )
    paths = {}
    for row in select_best_paths(messages_df, max_branches).orderBy("depth").collect():
        path = paths.setdefault((row.conv_id, row.branch), [])
        assert row.depth == len(path)
        path.append(row.message_id)
    return paths


def test_best_paths_match_brute_force(spark):
    rng, messages, expected = random.Random(1), [], {}
    for conv_id, size in enumerate([1, 2, 9, 40, 150]):
        parents = [None, *(rng.randint(max(0, i - 4), i - 1) for i in range(1, size))]
        scores = [float(rng.randint(-2, 2)) for _ in parents]
        messages += [(conv_id, i, parents[i], scores[i]) for i in range(size)]
        paths = []
        for i, parent in enumerate(parents):
            paths.append([*(paths[parent] if i else ()), i])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[i] for i in path) / len(path), -len(path))
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert collect_branch_paths(spark, messages, 3) == expected


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        *[(1, 1, 99, None), (1, 2, 1, float("nan"))],
        *[
            (2, 1, 2, 1.0),
            (2, 2, 1, 1.0),
            (2, 3, 2, 1.0),
            (2, 4, 4, 1.0),
            (2, 5, None, 0.0),
        ],
        *[
            (3, 1, None, 0.0),
            (3, 1, None, 0.0),
            (3, 2, 1, 1.0),
            (3, 3, 1, 0.0),
            (3, 3, 1, 2.0),
        ],
        *[(None, 1, None, 0.0), (None, None, 1, 0.0)],
    ]
    assert collect_branch_paths(spark, messages, 2) == {
        (1, 1): [1, 2],
        (2, 1): [5],
        (3, 1): [1, 3],
        (3, 2): [1, 2],
        (None, 1): [1, None],
    }


def test_formats_conversation_with_loss_spans(spark):
    messages = [
        (1, 1, None, "user", "é</s>", 0.0),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 3, 1, "assistant", "a\\b", 2.0),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == r"<|turn|>user<|text|>é<\/s></s><|turn|>assistant<|text|>a\\b</s>"
    )
    assert (row.branch, row.branch_score, row.loss_spans) == (1, 1.0, [(56, 4)])


def test_adversarial_text_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        *DEFAULT_TEMPLATE.control_strings,
        *"\\\\<|>/s[\n\r🙂$1",
        "<|tu",
        "rn|>",
        "\\<",
        "</",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", LONG_TEXT)])
    rows = [
        (n, turn, *msg) for n, chat in enumerate(chats) for turn, msg in enumerate(chat)
    ]
    formatted_df = format_conversations(
        link_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id", text, parse_turns(text), extract_loss_span_texts(text, "loss_spans")
    )
    for (_, text, turns, span_texts), chat in zip(
        sorted(parsed_df.collect()), chats, strict=True
    ):
        assert turns == chat
        assert span_texts == [content for role, content in chat if role == "assistant"]
        counts = [text.count(control) for control in DEFAULT_TEMPLATE.control_strings]
        assert counts == [len(chat)] * 3 + [0] * len(DEFAULT_TEMPLATE.reserved)


def test_preserves_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
        (1, -1, None, None),
    ]
    formatted_df = format_conversations(
        link_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    serialized_turns = b"\n\nuser\na\nuser\na\nuser\nb\nassistant\nz\n"
    digests = [
        hashlib.sha256(content).hexdigest() for content in (serialized_turns, b"z")
    ]
    assert_same_rows(
        conversation_digests(formatted_df), [(1, 5, digests[0], 1, digests[1], 125)]
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            link_turns(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("control", ["<", "<a<", "a\\b", "<|turn"])
def test_template_rejects_unescapable_control_strings(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))
