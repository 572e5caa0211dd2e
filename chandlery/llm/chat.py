"""Chat formatting: select the best root-to-leaf paths from reply trees and render each as a training example.

A message table has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are found with self-joins
using pointer doubling, so a tree of depth d takes log d passes. Message text is joined only after paths are selected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.llm.corpus import text_or_empty
from chandlery.llm.expressions import let, prefix_scan
from chandlery.llm.shuffles import join_skewed, checkpoint, store
from chandlery.operators.ranking import number_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_NODE_KEY = ["tree", "node"]


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert a turn log (`conv_id`, `turn`, `role`, `text`) to messages, each with the previous row as its parent.

    Duplicate rows are kept. Rows are ordered by turn (nulls last), then role and text. IDs come from a single global
    sort, so the parent ID of a conversation's first row falls outside that conversation, making the row its root.
    """
    normalized_df = turns_df.select("conv_id", "turn", "role", text_or_empty())
    numbered_df = number_rows(
        normalized_df,
        ["conv_id", F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "text"],
        "message_id",
    )
    return numbered_df.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    ).drop("turn")


def best_paths(messages_df: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the top `branches` root-to-leaf paths per conversation, or all paths if `branches` is None.

    The output columns are `conv_id`, `branch` (1-based), `leaf_id`, `score` and `turns`. A path's score is the mean of
    its message scores, with null and NaN treated as 0. Ties are broken by longest path, then lowest leaf ID. `turns`
    lists `role` and `text` from root to leaf, with nulls replaced by empty strings.

    A message with a null or missing parent is a root. Messages that have a null ID, are in a cycle or descend from one
    are excluded. Rows are deduplicated by ID, keeping the highest (score, role, text, parent). Rows with a null
    `conv_id` form one conversation, extra columns are ignored, and empty input produces empty output.
    """
    nodes_df = store(_deduplicate_messages(messages_df), "messages")
    jump_tables = _build_jump_tables(
        nodes_df.select(
            *_NODE_KEY,
            "ancestor",
            F.lit(1).alias("depth"),
            F.col("score").alias("total"),
        )
    )
    rooted_df = jump_tables[-1].where(F.col("ancestor").isNull())

    parents_df = nodes_df.select("tree", F.col("ancestor").alias("node")).distinct()
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("depth"), "node"
    )
    leaves_df = rooted_df.join(parents_df, _NODE_KEY, "left_anti").withColumn(
        "score", F.col("total") / F.col("depth")
    )
    ranked_df = leaves_df.withColumn("branch", F.row_number().over(rank_window))
    selected_df = (
        ranked_df if branches is None else ranked_df.where(F.col("branch") <= branches)
    )

    path_nodes_df = checkpoint(
        selected_df.select(
            *_NODE_KEY, "depth", "branch", F.col("node").alias("leaf_id"), "score"
        )
    )
    for level, jump_df in reversed(list(enumerate(jump_tables[:-1]))):
        path_nodes_df = checkpoint(_with_ancestors(path_nodes_df, jump_df, 1 << level))
    turns = F.sort_array(
        F.collect_list(F.struct("depth", F.struct("role", "text").alias("turn")))
    )["turn"]
    return (
        join_skewed(
            path_nodes_df,
            nodes_df.select(*_NODE_KEY, "role", "text"),
            _NODE_KEY,
            "leaf_id",
        )
        .groupBy(F.col("tree.conv_id").alias("conv_id"), "branch", "leaf_id", "score")
        .agg(turns.alias("turns"))
    )


def format_conversations(messages_df: DataFrame, branches: int | None = 1) -> DataFrame:
    """Render the paths from `best_paths` as ChatML, replacing `turns` with `formatted` and `loss_mask`.

    Each turn is `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. Text is escaped and roles
    are percent-encoded, so neither can inject a turn. The mask lists the `start` and exclusive `end` of each assistant
    text in code points; empty text has an empty span. Messages and conversations are never truncated.
    """
    turns = F.transform(
        "turns",
        lambda turn: F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")).alias(
                "head"
            ),
            escape(turn["text"]).alias("body"),
            (turn["role"] == TRAINED_ROLE).alias("trained"),
        ),
    )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            turn["trained"],
            F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
        )

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    loss_mask = F.array_compact(
        F.zip_with(
            "turns",
            prefix_scan(F.transform(rendered_turns, lambda turn: F.length(turn))),
            get_loss_span,
        )
    )
    return (
        best_paths(messages_df, branches)
        .withColumn("turns", turns)
        .withColumns(
            {"formatted": F.array_join(rendered_turns, ""), "loss_mask": loss_mask}
        )
        .drop("turns")
    )


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash between `<` and `|`, even if they are already escaped."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        role = F.substr(turn, F.lit(1), header_end - 1)
        body = F.substr(
            turn, header_end + 1, F.length(turn) - header_end - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def extract_trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask.

    Spans are sliced from a fixed-width UTF-32 copy to avoid scanning for code point offsets. Each slice starts one code
    point early because the decoder would otherwise strip a leading byte order mark from the text.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    return let(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(loss_mask, lambda span: extract_span(utf32, span)),
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Keep one row per message. `tree` wraps `conv_id` in a struct to make it a null-safe join key."""
    dedup_window = Window.partitionBy(*_NODE_KEY).orderBy(
        *map(F.desc, ["score", "role", "text", "ancestor"])
    )
    return (
        messages_df.select(
            F.struct("conv_id").alias("tree"),
            F.col("message_id").alias("node"),
            F.col("parent_id").alias("ancestor"),
            F.nanvl(
                F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
            ).alias("score"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            text_or_empty(),
        )
        .where(F.col("node").isNotNull())
        .withColumn("version", F.row_number().over(dedup_window))
        .where(F.col("version") == 1)
        .drop("version")
    )


def _build_jump_tables(edges_df: DataFrame) -> list[DataFrame]:
    """Build tables of each node's `ancestor` 1, 2, 4, ... levels up, with the accumulated `depth` and `total` score.

    `ancestor` is null once a jump passes the root. If a pass resolves no new nodes, the rest all lead to cycles.
    """
    jump_tables = [edges_df]
    prev_unresolved_count = None
    while (
        unresolved_count := jump_tables[-1].where(F.col("ancestor").isNotNull()).count()
    ) not in (0, prev_unresolved_count):
        ancestors_df = jump_tables[-1].toDF(
            "tree", "ancestor", "further", "depth_above", "total_above"
        )
        next_jump_df = join_skewed(
            jump_tables[-1], ancestors_df, ["tree", "ancestor"], "node", how="left"
        ).select(
            *_NODE_KEY,
            F.col("further").alias("ancestor"),
            (F.col("depth") + F.coalesce("depth_above", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("total_above", F.lit(0.0))).alias("total"),
        )
        jump_tables.append(checkpoint(next_jump_df))
        prev_unresolved_count = unresolved_count
    return jump_tables


def _with_ancestors(
    path_nodes_df: DataFrame, jump_df: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each path node's ancestor `distance` levels up, if one exists."""
    node_and_ancestor = F.stack(
        F.lit(2), "node", "depth", "ancestor", F.col("depth") - distance
    ).alias("node", "depth")
    joined_df = join_skewed(
        path_nodes_df, jump_df.select(*_NODE_KEY, "ancestor"), _NODE_KEY, "leaf_id"
    )
    return joined_df.select(
        "tree", node_and_ancestor, "branch", "leaf_id", "score"
    ).where(F.col("depth") > 0)
