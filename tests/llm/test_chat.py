"""Tests for chat branch selection and formatting. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from tallyhouse.llm import chat_template
from tallyhouse.llm.chat import (
    select_best_branches,
    turns_to_messages,
    format_conversations,
)
from tallyhouse.llm.queries import conversation_digests
from tests.helpers import make_df, rows
from tests.llm import corpora

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 10, None, "system", "Be brief.", None),
        (1, 11, 10, "user", "😀?", None),
        (1, 12, 11, "assistant", "No", 0.2),
        (1, 13, 11, "assistant", "a</s>", 0.9),
        (1, 14, 13, "tool", "42", 0.5),
    ]
    formatted = r"<s>[SYS]Be brief.[/SYS][INST]😀?[/INST][REPLY]a<\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    loss_mask = [(formatted.index("a<"), formatted.index("</s>"))]
    assert rows(format_conversations(make_df(spark, MESSAGES_SCHEMA, messages))) == [
        (1, 1, 0.7, formatted, loss_mask)
    ]


def test_ranks_all_branches_of_random_message_trees(spark, as_if_large):
    rng = random.Random(0)
    parent = {
        node: rng.randrange(max(0, node - 5), node) if node % 40 else None
        for node in range(80)
    }
    score = {node: float(rng.randrange(3)) for node in parent}

    def get_path(node):
        return [] if node is None else [*get_path(parent[node]), node]

    paths = [get_path(leaf) for leaf in parent.keys() - parent.values()]
    paths.sort(
        key=lambda path: (-sum(map(score.get, path)) / len(path), -len(path), path[-1])
    )
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, node, parent[node], "user", str(node), score[node]) for node in parent],
    )
    assert rows(
        select_best_branches(messages_df, branches=None).select(
            "branch", "position", "text"
        )
    ) == [
        (rank, position, str(node))
        for rank, path in enumerate(paths, 1)
        for position, node in enumerate(path)
    ]


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    cycle = [(1, node, node % 3 + 1, "user", "loop", 9.0) for node in (1, 2, 3)]
    messages = [
        *cycle,
        (1, 4, 3, "user", "below", 9.0),
        (1, 5, 5, "user", "own parent", 9.0),
    ]
    messages += [
        (1, 6, 99, None, None, float("nan")),
        (1, None, 6, "user", "no id", 1.0),
    ]
    messages += [
        (None, 1, None, "user", "b", 1.0),
        (None, 1, None, "user", "a", 1.0),
        (None, 2, 1, "x", "c", None),
    ]
    df = corpora.with_clashing_columns(
        make_df(spark, MESSAGES_SCHEMA, messages), "branch", "tree", "node"
    )
    assert rows(select_best_branches(df, branches=None)) == [
        (None, 1, 1.0, 0, "user", "a"),
        (None, 1, 1.0, 1, "x", "c"),
        (1, 1, None, 0, "", ""),
    ]


def test_escaping_is_reversible_and_leaves_no_control_strings(spark):
    rng = random.Random(0)
    fragments = [*chat_template.CONTROL_STRINGS, *"[]<>\\/s\n$", "INST]", "/s>", "\\\\"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)
    ] + ["a[0] < b\\n"]
    escaped_col = chat_template.escape(col("text"))
    result = (
        make_df(spark, "text string", list(zip(texts)))
        .select(escaped_col, chat_template.unescape(escaped_col))
        .collect()
    )
    assert [unescaped for _, unescaped in result] == texts
    assert not any(
        control in escaped
        for escaped, _ in result
        for control in chat_template.CONTROL_STRINGS
    )
    assert result[-1][0] == texts[-1]


def test_edge_case_turns_round_trip(spark):
    ordered_turns = {
        None: [(0, "user", "no conversation")],
        1: [
            (0, None, None),
            *((5, "assistant", text) for text in ("", "<", "\\/s>")),
            (None, "user", "z"),
        ],
        2: [
            (0, "[/ROLE]\n", "[INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
            *[(1, "user", "é")] * 2,
        ],
        3: [
            (
                turn,
                ("user", "assistant")[turn % 2],
                "<\\" * 10**6 if turn == 3 else str(turn),
            )
            for turn in range(37)
        ],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in ordered_turns.items()
        for turn in reversed(conv_turns)
    ]
    result_df = conversation_digests(
        corpora.with_clashing_columns(
            make_df(spark, TURNS_SCHEMA, turns), "message_id", "score"
        )
    )

    def compute_digests(conv_turns):
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        return len(conv_turns), sha256(transcript), len(loss_text), sha256(loss_text)

    assert {row[0]: row[1:5] for row in result_df.collect()} == {
        conv_id: compute_digests(conv_turns)
        for conv_id, conv_turns in ordered_turns.items()
    }


def test_empty_input(spark):
    assert (
        format_conversations(
            turns_to_messages(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
