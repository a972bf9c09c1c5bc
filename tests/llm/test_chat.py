"""Tests for conversation prefix trees. All turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from roadflow.llm import queries
from roadflow.llm.chat import format_conversations, read_conversations
from roadflow.llm.chat_template import ChatTemplate
from roadflow.llm.tokenizer import load_tokenizer
from roadflow.session import session_setting
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored_rows

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.TRAINING_VOCABULARY)


def make_conversations_df(spark, conversations: list[list[str]]):
    """Build a conversations DataFrame with alternating user and assistant turns."""
    rows = [
        (conv_id, turn, ROLES[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows[::-1], CONVERSATION_SCHEMA).selectExpr(
        "*", "'extra' AS turns"
    )


def test_tree_deduplicates_turns_and_limits_attention_to_ancestors(spark, tokenizer):
    conversations = [
        ["hi", "hello", "why?", "because"],
        ["hi", "hello", "how?", "like so"],
        ["hi", "hello", "how?", "like so"],
        ["hi", "good day", "why?"],
        ["hi"],
    ]
    trees = format_conversations(
        make_conversations_df(spark, [*conversations, ["other"]]), tokenizer
    ).collect()
    tree = max(trees, key=lambda tree: len(tree.turns))
    assert sorted(len(tree.turns) for tree in trees) == [1, 8]
    assert sorted(turn.conversations for turn in tree.turns) == [1, 1, 1, 1, 2, 2, 3, 5]

    stack = [-1]
    for turn_idx, turn in enumerate(tree.turns):
        # In depth-first order, a turn's parent is always still on the stack.
        stack = [*stack[: stack.index(turn.parent) + 1], turn_idx]
        path_positions = [
            pos
            for idx in stack[1:]
            for pos in range(tree.turns[idx].start, tree.turns[idx].end)
        ]
        assert [
            pos for start, end in turn.attends for pos in range(start, end)
        ] == path_positions
        assert [tree.position_ids[pos] for pos in path_positions] == list(
            range(len(path_positions))
        )
    for conv_id, last_turn_idx in tree.conversations:
        token_ids = [
            i
            for start, end in tree.turns[last_turn_idx].attends
            for i in tree.token_ids[start:end]
        ]
        turns = enumerate(conversations[conv_id])
        assert tokenizer.decode(token_ids) == "".join(
            f"[INST]{ROLES[idx % 2]}[/INST]{text}</s>" for idx, text in turns
        )


def test_control_tokens_are_escaped_and_texts_round_trip(spark, tokenizer):
    rng = random.Random(1)
    control_tokens = ChatTemplate().controls
    fragments = [
        *control_tokens,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "$1",
        "\n",
        " ",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    conversations = [
        [text, text] for text in [*texts, *EDGE_CASE_TEXTS, generate_text(30_000, 1)]
    ]
    trees_df = format_conversations(
        make_conversations_df(spark, conversations), tokenizer
    )
    decoded_rows = sorted(read_conversations(trees_df, tokenizer).collect())
    for row, (text, _) in zip(decoded_rows, conversations, strict=True):
        assert list(map(tuple, row.turns)) == [(role, text or "") for role in ROLES]
        assert row.loss_text == (text or "")
        assert [row.formatted.count(token) for token in control_tokens] == [
            2,
            2,
            2,
            0,
            0,
        ]


def test_conversations_with_shared_prefix_are_split_into_bounded_trees(
    spark, tokenizer
):
    conversations = [
        ["the usual question", f"answer {min(n, 300)}"] for n in range(600)
    ]
    trees_df = format_conversations(
        make_conversations_df(spark, conversations), tokenizer, ChatTemplate(), 400, 50
    )
    sizes = trees_df.selectExpr("size(token_ids)", "size(conversations)").collect()
    assert (
        all(num_tokens <= 400 and num_convs <= 50 for num_tokens, num_convs in sizes)
        and len(sizes) < 30
    )
    decoded_df = read_conversations(trees_df, tokenizer).select("conv_id", "loss_text")
    assert_rows_equal(
        decoded_df,
        [(conv_id, answer) for conv_id, (_, answer) in enumerate(conversations)],
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, tokenizer):
    ordered_rows = [
        (1, 0, None, "a"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, "user", "c"),
    ]
    rows = [*ordered_rows, (1, None, "[/INST]", None), (None, 0, "assistant", "d")]
    trees_df = format_conversations(
        create_literal_df(spark, rows[::-1], CONVERSATION_SCHEMA), tokenizer
    )
    turns_by_conv_id = {
        row.conv_id: row.turns
        for row in read_conversations(trees_df, tokenizer).collect()
    }
    assert turns_by_conv_id == {
        1: [("", "a"), ("user", "b"), ("user", "b"), ("user", "c"), ("[/INST]", "")],
        None: [("assistant", "d")],
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_groups_by_first_turn_regardless_of_turn_number(
    spark, tokenizer, broadcast_limit
):
    shared_prefix_rows = [
        (1, 0, "a"),
        (2, 7, "a"),
        (2, None, "b"),
        (3, None, "a"),
        (None, 0, "a"),
    ]
    tied_rows = [(4, 0, "z"), (4, 0, "a")]
    other_rows = [
        (5, 0, "z"),
        (6, 0, "y"),
        (6, 1, "a"),
        *((i, 0, f"own {i}") for i in range(7, 60)),
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn, text in shared_prefix_rows + tied_rows + other_rows
    ]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        trees = format_conversations(
            create_literal_df(spark, rows, CONVERSATION_SCHEMA), tokenizer
        ).collect()
    conv_ids_per_tree = [
        {conv_id for conv_id, _ in tree.conversations} for tree in trees
    ]
    assert [ids for ids in conv_ids_per_tree if len(ids) > 1] == [{1, 2, 3, 4, None}]
    assert len(trees) == 56


def test_shuffles_by_conversation_once_when_broadcast_is_disabled(
    spark, tokenizer, tmp_path
):
    make_conversations_df(spark, [["hi", "a"], ["hi", "b"], ["other"]]).write.parquet(
        str(tmp_path / "rows")
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        plan = get_physical_plan(
            format_conversations(spark.read.parquet(str(tmp_path / "rows")), tokenizer)
        )
    # One shuffle for the rows and one for the ids, each shared by both branches of the plan.
    assert (
        plan.count("- Exchange hashpartitioning") == plan.count("ReusedExchange") == 2
    )


def test_empty_input_returns_no_trees_and_ambiguous_control_tokens_raise(spark):
    assert (
        queries.compute_conversation_digests(
            create_literal_df(spark, [], CONVERSATION_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="<<END>>")


def test_digests_match_reference_on_sample_data(spark, data_root):
    turns_by_conv_id = defaultdict(list)
    rows = stored_rows(
        data_root / "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(rows):
        turns_by_conv_id[conv_id].append((role, text))

    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(transcript),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    conversations_df = queries.read_corpus_table(
        spark, str(data_root / "sf0.01"), "conversations"
    )
    assert_rows_equal(
        queries.compute_conversation_digests(conversations_df).drop("formatted_chars"),
        expected,
    )
