"""Test quote-based reply linking on threads with a known structure. All messages are synthetic."""

import random
import re
import textwrap
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests import by_hand
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.metrics import get_executed_nodes
from waitmark.llm.quotations import (
    build_chats,
    chats_from_messages,
    conversation_chats,
    format_chats,
    link_replies,
)

MESSAGE_SCHEMA = (
    "thread_id long, message_id long, sent_at long, role string, text string"
)


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_thread_is_rendered_in_reply_order_with_quotes_stripped(spark, tmp_path):
    question = "Where do the geese go in winter, and why do they leave so early?"
    rewrapped_quote = quote_text(textwrap.fill(question.upper(), 25))
    messages = [
        (1, 10, 1, "ann", question),
        (1, 11, 2, "bob", f"On Monday ann wrote:\r\n{rewrapped_quote}\r\n\r\nSouth."),
        (1, 12, 3, "cy", f"No idea.\n\n>{question}"),
        (1, 13, 4, "ann", f"bob wrote:\n\n> > {question}\n> South.\n\nThanks!"),
        (2, 20, 5, None, f"> {question}\nAnother thread."),
    ]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    chats = (
        chats_from_messages(spark, str(tmp_path), part_messages=3)
        .orderBy("thread_id", "part")
        .collect()
    )
    assert [
        [(m.message_id, m.reply_to, m.depth, m.content) for m in chat.messages]
        for chat in chats
    ] == [
        [(10, None, 0, question), (11, 10, 1, "South."), (13, 11, 2, "Thanks!")],
        [(12, 10, 1, "No idea.")],
        [(20, None, 0, f"> {question}\nAnother thread.")],
    ]
    assert [chat.text for chat in chats[1:]] == [
        "<|im_start|>cy\nNo idea.<|im_end|>\n",
        f"<|im_start|>unknown\n> {question}\nAnother thread.<|im_end|>\n",
    ]


def test_deep_and_wide_reply_trees_are_ordered_depth_first(
    spark, without_broadcasts, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    parents = [
        None,
        *range(60),
        *(
            rng.choice([None, 0, 0, rng.randrange(message_id)])
            for message_id in range(61, 500)
        ),
    ]
    bodies = [
        f"Message number {message_id}\n\nKind regards"
        for message_id in range(len(parents))
    ]
    texts = [
        text if parent is None else f"{text}\n{quote_text(bodies[parent])}"
        for text, parent in zip(bodies, parents)
    ]

    def walk_depth_first(node, depth):
        yield node, depth
        for child in (child for child, parent in enumerate(parents) if parent == node):
            yield from walk_depth_first(child, depth + 1)

    expected = [
        (node, parents[node], root, depth, position, bodies[node])
        for root in (node for node, parent in enumerate(parents) if parent is None)
        for position, (node, depth) in enumerate(walk_depth_first(root, 0))
    ]
    rows = rng.sample(
        [
            (7, message_id, message_id, "user", text)
            for message_id, text in enumerate(texts)
        ],
        len(texts),
    )
    replies_df = link_replies(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert_same_rows(
        collect_rows(
            replies_df,
            "message_id",
            "reply_to",
            "root.message_id",
            "depth",
            "position",
            "content",
        ),
        expected,
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        format_chats(replies_df)._jdf.queryExecution().executedPlan().toString(),
    )


def test_edge_case_rows_are_preserved(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        ((None, 1, None, None, "first"), None, "first"),
        ((None, 2, 0, "b", "> first\nsecond"), 1, "second"),
        ((None, 2, 0, "b", "> first\nsecond"), 1, "second"),
        ((None, None, 0, "c", None), None, ""),
        ((1, 3, 5, "a", "> later\ntoo early"), None, "> later\ntoo early"),
        ((1, 4, 5, "b", "later"), None, "later"),
        ((1, 5, 5, "b", "echo\n> echo"), None, "echo\n> echo"),
        ((1, 6, 6, "a", long_text), None, long_text),
        ((1, 7, 7, "b", quote_text(long_text)), 6, ""),
        (
            (1, 8, 8, "b", "> lost\n>> later\nvia a lost message"),
            4,
            "> lost\nvia a lost message",
        ),
        (
            (2, 9, 1, "a", " \n\none two three four\n\n\n\nend \t\n"),
            None,
            "one two three four\n\nend",
        ),
        ((2, 10, 2, "b", "> one\ttwo  three　four \rspaced oddly"), 9, "spaced oddly"),
        ((2, 11, 3, "b", "\n  "), None, ""),
        (
            (3, 12, 1, "a", "Try:\n>>> print(1)\n1\n>>>"),
            None,
            "Try:\n>>> print(1)\n1\n>>>",
        ),
        ((3, 13, 2, "b", "> try:\n>\n> 1\nOr:\n>>> print(2)"), 12, "Or:\n>>> print(2)"),
        (
            (3, 14, 3, "c", "Hi\nDee wrote:\n\n> in a lost message\n>> too\nBye"),
            None,
            "Hi\nBye",
        ),
    ]
    messages_df = corpus.with_conflicting_columns(
        spark.createDataFrame([row for row, _, _ in cases], MESSAGE_SCHEMA)
    )
    actual = collect_rows(
        link_replies(messages_df), "message_id", "reply_to", "content"
    )
    assert_same_rows(
        actual, [(row[1], reply_to, content) for row, reply_to, content in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(link_replies(spark.createDataFrame([], MESSAGE_SCHEMA))).collect()
        == []
    )
    assert build_chats(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []


def test_grouped_and_distributed_threads_produce_same_chats(spark, without_broadcasts):
    reply = (2, 2, "b", "> first\nsecond")
    thread = [
        (1, 1, "a", "first\r\n"),
        reply,
        reply,
        (None, 3, None, None),
        (None, 3, "c", "x"),
    ]
    rows = [(thread_id, *message) for thread_id in (None, 1, 2) for message in thread]
    rows += [(2, 9, 9, "d", "> first\nme too")] * 300
    messages_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    )
    expected = format_chats(link_replies(messages_df)).collect()
    assert sum(chat.n_messages for chat in expected) == len(rows)

    grouped_df = build_chats(messages_df)
    partly_distributed_df = build_chats(messages_df, thread_bytes=10_000)
    node_names = [node.nodeName() for node in get_executed_nodes(grouped_df)]
    assert node_names.count("Exchange") == 1 and not re.search(
        "Python|Pandas|Arrow", " ".join(node_names)
    )
    for chats_df in (grouped_df, partly_distributed_df):
        assert sorted(map(repr, chats_df.collect())) == sorted(map(repr, expected))


def reference_parents(texts):
    """Yield (message ID, parent ID) by comparing every quoted passage with the unquoted text of every other message."""
    passages_by_message = []
    for text in texts:
        lines = [(line.count(">"), line.lstrip("> ")) for line in text.split("\n")]
        runs = groupby(lines, lambda line: line[0] if line[1] else None)
        paragraphs = [
            (level, " ".join(words for _, words in run))
            for level, run in runs
            if level is not None
        ]
        full_texts = [
            (
                min_level,
                " ".join(
                    words for level, words in lines if words and level >= min_level
                ),
            )
            for min_level in (0, 1)
        ]
        passages_by_message.append(
            {passage for passage in lines + paragraphs + full_texts if passage[1]}
        )
    for message_id, passages in enumerate(passages_by_message):
        scores = Counter()
        for level, words in passages:
            source_ids = [
                other_id
                for other_id, other_passages in enumerate(passages_by_message)
                if (0, words) in other_passages
            ]
            if level and source_ids and source_ids[0] < message_id:
                scores[level, source_ids[0]] += 1000 * len(words) // len(source_ids)
        yield message_id, max(
            (
                (-level, score, source_id)
                for (level, source_id), score in scores.items()
            ),
            default=[None],
        )[-1]


def test_parents_match_brute_force_reference(spark):
    rng, texts = random.Random(0), []
    for _ in range(150):
        lines = [
            rng.choice(["", "ok", "x" * rng.randint(1, 9) + str(rng.randrange(20))])
            for _ in range(4)
        ]
        for source_text in rng.sample(texts, min(len(texts), rng.randrange(3))):
            lines += quote_text(source_text).split("\n")[rng.choice([0, 0, 2, 4]) : 12]
        texts.append("\n".join(lines))
    messages_df = spark.createDataFrame(
        [
            (1, message_id, message_id, "a", text)
            for message_id, text in enumerate(texts)
        ],
        MESSAGE_SCHEMA,
    )
    assert_same_rows(
        collect_rows(link_replies(messages_df), "message_id", "reply_to"),
        reference_parents(texts),
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_each_conversation_becomes_one_chat_with_all_turns_in_order(
    spark, request, settings, data
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = request.getfixturevalue(data)
    turns_by_conv = defaultdict(list)
    for turn in by_hand.read(data_dir, "conversations"):
        turns_by_conv[turn["conv_id"]].append(
            (turn["turn"], turn["role"], (turn["text"] or "").rstrip())
        )
    chats = conversation_chats(spark, data_dir).collect()
    assert sorted(chat.conv_id for chat in chats) == sorted(turns_by_conv)
    for chat in chats:
        assert_same_rows(
            [
                (message.message_id, message.role, message.content)
                for message in chat.messages
            ],
            turns_by_conv[chat.conv_id],
        )
        message_ids = [
            -1 if message.message_id is None else message.message_id
            for message in chat.messages
        ]
        assert message_ids == sorted(message_ids)
