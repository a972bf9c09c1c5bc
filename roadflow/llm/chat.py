"""Format conversations as prefix trees so that shared turns are trained on only once.

Conversations with a common prefix are merged into one sequence containing the turns of their prefix
tree in depth-first order. Each token keeps its position ID from the original conversation, and each
turn lists the intervals it may attend to: its ancestors and itself. The model's outputs for a tree
therefore match those for the individual conversations.

Sorting conversations by their turns puts them in depth-first order. A single range shuffle thus
balances the partitions even when first turns are skewed, and each task builds its trees in one
pass. Conversations with a unique first turn are detected by hash beforehand and skip the sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    isnull,
    octet_length,
    rank,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from roadflow.llm.chat_template import ChatTemplate
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import TextBatch, bounded_slices, configure_arrow_batch_size
from roadflow.llm.tokenizer import Tokenizer
from roadflow.sources.workspace import materialize

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, parent: int,
                       attends: array<struct<start: int, end: int>>, conversations: int>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>"""


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 16_384,
    max_conversations: int = 4096,
    trained_role: str = "assistant",
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one training sequence per prefix tree.

    Output columns:

    - ``token_ids``, ``position_ids`` and ``loss_mask``, which is true for ``trained_role`` text;
    - ``turns``: each turn's half-open token range, ``parent`` index (-1 for the root), causal
      attention intervals (``attends``), and number of ``conversations``, for loss weighting;
    - ``conversations``: each conversation's ``conv_id`` and ``last_turn`` index.

    A tree is emitted when it would exceed ``max_tokens`` or ``max_conversations``, or at the end of
    a partition; the next tree repeats the shared prefix. Conversations are never truncated: one
    that exceeds ``max_tokens`` gets its own tree.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` (nulls last),
    then by role and text, and duplicates are kept. Rows with a null ``conv_id`` form a single
    conversation. Extra columns are ignored, and empty input produces no trees.
    """
    configure_arrow_batch_size(turns_df.sparkSession)
    broadcast_tokenizer = CachedBroadcast(turns_df.sparkSession, tokenizer)
    schema = to_arrow_schema(DataType.fromDDL(_TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for batch in batches:
            for chunk in bounded_slices(batch["bytes"].to_numpy(), 1 << 20):
                tree_rows = []
                encoded = _encode_conversations(
                    batch["turns"][chunk], broadcast_tokenizer.value, template.turn_end
                )
                for conv_id, turns in zip(batch["conv_id"][chunk].to_pylist(), encoded):
                    if not tree.accepts(turns, max_tokens, max_conversations):
                        tree_rows.append(tree.as_row())
                        tree = _PrefixTree()
                    tree.add(conv_id, turns)
                yield pa.RecordBatch.from_pylist(tree_rows, schema)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.as_row()], schema)

    flagged_df = _with_shared_prefix_flag(_normalize_turns(turns_df))
    unique_prefix_df = _assemble_conversations(
        flagged_df.where("NOT may_share"), template, trained_role
    )
    shared_prefix_df = _assemble_conversations(
        flagged_df.where("may_share"), template, trained_role
    )
    sorted_df = shared_prefix_df.orderBy(
        transform("turns", lambda turn: xxhash64(turn)), "conv_id"
    )
    return unique_prefix_df.mapInArrow(build_trees, _TREE_SCHEMA).union(
        sorted_df.mapInArrow(build_trees, _TREE_SCHEMA)
    )


def read_conversations(
    trees_df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from the tokens its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` as ``(role, text)`` structs, and
    ``loss_text``, the unescaped text selected by the loss mask. With a lossless tokenizer these
    match the input, so the result shows exactly what a model would be trained on.
    """
    broadcast_tokenizer = CachedBroadcast(trees_df.sparkSession, tokenizer)
    decoded_ddl = "conv_id bigint, formatted string, masked string"
    schema = to_arrow_schema(DataType.fromDDL(decoded_ddl))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["token_ids"].value_lengths().to_numpy(), 1 << 18
            ):
                trees = batch[chunk].to_struct_array()
                rows = [
                    row
                    for tree in trees
                    for row in _decode_conversations(tree, broadcast_tokenizer.value)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    projected_df = trees_df.select("token_ids", "loss_mask", "turns", "conversations")
    return projected_df.mapInArrow(decode_batches, decoded_ddl).select(
        "conv_id",
        "formatted",
        template.parse(col("formatted")).alias("turns"),
        template.unescape(col("masked")).alias("loss_text"),
    )


@dataclass(frozen=True)
class _EncodedTurn:
    """A turn's token IDs as bytes, and the token range that contributes to the loss."""

    tokens: bytes
    loss: range

    @property
    def ids(self) -> np.ndarray:
        return np.frombuffer(self.tokens, np.int32)


@dataclass
class _PrefixTreeNode:
    start: int
    end: int
    parent: int
    attends: list[tuple[int, int]]
    conversations: int = 0


@dataclass
class _PrefixTree:
    """A prefix tree built depth-first; ``path`` holds the latest conversation's node indices."""

    turns: list[_EncodedTurn] = field(default_factory=list)
    nodes: list[_PrefixTreeNode] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)

    def accepts(
        self, turns: list[_EncodedTurn], max_tokens: int, max_conversations: int
    ) -> bool:
        if not self.conversations:
            return True
        prefix_length = self._shared(turns)
        num_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        within_token_limit = (
            num_new_tokens == 0 or self.nodes[-1].end + num_new_tokens <= max_tokens
        )
        return (
            prefix_length > 0
            and within_token_limit
            and len(self.conversations) < max_conversations
        )

    def add(self, conv_id: int | None, turns: list[_EncodedTurn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            self._append(turn)
        for node_idx in self.path:
            self.nodes[node_idx].conversations += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self) -> dict:
        token_ids = np.concatenate([turn.ids for turn in self.turns])
        position_ids = np.empty(len(token_ids), np.int32)
        loss_mask = np.zeros(len(token_ids), bool)
        for turn, node in zip(self.turns, self.nodes):
            context_length = sum(end - start for start, end in node.attends)
            position_ids[node.start : node.end] = np.arange(
                context_length - len(turn.ids), context_length
            )
            loss_mask[node.start + turn.loss.start : node.start + turn.loss.stop] = True
        return {
            "token_ids": token_ids,
            "position_ids": position_ids,
            "loss_mask": loss_mask,
            "turns": [vars(node) for node in self.nodes],
            "conversations": self.conversations,
        }

    def _shared(self, turns: list[_EncodedTurn]) -> int:
        """Return the number of leading turns shared with the latest conversation."""
        pairs = enumerate(zip(self.path, turns))
        mismatch_depths = (
            depth for depth, (node_idx, turn) in pairs if self.turns[node_idx] != turn
        )
        return next(mismatch_depths, min(len(self.path), len(turns)))

    def _append(self, turn: _EncodedTurn) -> None:
        start = self.nodes[-1].end if self.nodes else 0
        end = start + len(turn.ids)
        parent = self.path[-1] if self.path else -1
        intervals = list(self.nodes[parent].attends) if self.path else []
        is_contiguous = intervals and intervals[-1][1] == start
        intervals.append((intervals.pop()[0] if is_contiguous else start, end))
        self.path.append(len(self.nodes))
        self.nodes.append(_PrefixTreeNode(start, end, parent, intervals))
        self.turns.append(turn)


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    return turns_df.selectExpr("bigint(conv_id) AS conv_id", "turn", *string_exprs)


def _with_shared_prefix_flag(turns_df: DataFrame) -> DataFrame:
    """Add ``may_share``, which is false only if the conversation's first turn is unique.

    All rows with rank 1 count as first turns, which avoids comparing text to break ties.
    """
    hashed_df = turns_df.select(
        "conv_id", "turn", xxhash64("role", "text").alias("opening")
    )
    turn_rank = rank().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"))
    )
    first_turns_df = hashed_df.withColumn("place", turn_rank).where("place = 1")
    first_hashes_df = materialize(first_turns_df.select("conv_id", "opening"))
    duplicate_hashes_df = materialize(
        first_hashes_df.groupBy("opening").count().where("count > 1")
    )
    candidates_df = first_hashes_df.join(
        duplicate_hashes_df, "opening", "semi"
    ).selectExpr("conv_id", "true AS may_share")
    flagged_df = turns_df.join(materialize(candidates_df.distinct()), "conv_id", "left")
    return flagged_df.withColumn("may_share", coalesce("may_share", isnull("conv_id")))


def _assemble_conversations(
    turns_df: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Return one row per conversation with its ordered, escaped ``turns`` and size in ``bytes``."""
    sortable_turn = struct(isnull("turn"), "turn", "role", "text")
    grouped_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).alias("rows"),
        F.sum(octet_length("text")).alias("bytes"),
    )
    turns = transform(
        "rows",
        lambda turn: struct(
            template.header(turn.role).alias("header"),
            template.escape(turn.text).alias("body"),
            (turn.role == trained_role).alias("is_trained"),
        ),
    )
    return grouped_df.select("conv_id", turns.alias("turns"), "bytes")


def _encode_conversations(
    conversations: pa.ListArray, tokenizer: Tokenizer, turn_end: str
) -> Iterator[list[_EncodedTurn]]:
    """Tokenize header, body and end marker separately to align the loss mask with token boundaries."""

    def encode_texts(texts: pa.Array) -> list[np.ndarray]:
        token_ids, offsets = tokenizer.encode(TextBatch.of(texts))
        return np.split(token_ids.astype(np.int32), offsets[1:-1])

    headers, bodies, trained_flags = conversations.flatten().flatten()
    (end_ids,) = encode_texts(pa.array([turn_end]))
    turns = [
        _EncodedTurn(
            b"".join((header, body, end_ids)),
            range(len(header), len(header) + len(body) * is_trained),
        )
        for header, body, is_trained in zip(
            encode_texts(headers), encode_texts(bodies), trained_flags.to_pylist()
        )
    ]
    offsets = conversations.offsets.to_numpy()
    return (turns[start:end] for start, end in pairwise(offsets - offsets[0]))


def _decode_conversations(
    tree: pa.StructScalar, tokenizer: Tokenizer
) -> Iterator[dict]:
    token_ids = tree["token_ids"].values.to_numpy()
    loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    turns, decoded_cache = tree["turns"].as_py(), {}
    for conversation in tree["conversations"].as_py():
        last_turn = conversation["last_turn"]
        if last_turn not in decoded_cache:
            token_indices = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in turns[last_turn]["attends"]
                ]
            )
            decoded_cache[last_turn] = {
                "formatted": tokenizer.decode(token_ids[token_indices]),
                "masked": tokenizer.decode(
                    token_ids[token_indices[loss_mask[token_indices]]]
                ),
            }
        yield {"conv_id": conversation["conv_id"], **decoded_cache[last_turn]}
