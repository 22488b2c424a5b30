"""Turn trees of replies into formatted conversations with loss masks, using built-in functions only.

*Messages* have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A *branch* is the
path from a root to a message without replies. Other columns are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    length,
    lit,
    nullifzero,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm import chat_template
from tallyhouse.llm.staging import Stage, keep, workspace


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Unscored messages from a log of ``conv_id``, ``turn``, ``role`` and ``text``: each row answers the one before.

    Every row stays, repeated ones too. Rows without ``turn`` come last, and ties go by role and text.
    """
    turns = turns.select(
        "conv_id", "turn", _null_to_empty("role"), _null_to_empty("text")
    )
    number = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    return turns.withColumn("message_id", number).select(
        "conv_id",
        "message_id",
        nullifzero(col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_best_branches(messages: DataFrame, *, branches: int | None = 1) -> DataFrame:
    """The turns of each conversation's best ``branches``, or of all for `None`.

    Gives ``conv_id``, ``branch`` (its rank, from 1), ``score``, ``position`` (from 0), ``role`` and ``text``.
    A branch scores the mean of its messages' scores to ten places, skipping those that are null, not
    finite or beyond 1e18. Unscored branches come last, and ties go to the longer one, then the smaller leaf.

    A null role or text is empty, and null is a ``conv_id`` like any other. A message whose parent is null
    or absent is a root. Messages without ``message_id``, and those in or below a loop, are left out. Of rows
    that share an id, the least by parent, role, text and score counts.
    """
    exact_score = col("score").try_cast("decimal(28, 10)").alias("score")
    content = struct(
        "parent_id", _null_to_empty("role"), _null_to_empty("text"), exact_score
    )
    # Unlike a bare id, a struct that holds a null equals itself in joins.
    tree = struct("conv_id").alias("tree")
    with workspace() as stage:
        named = messages.filter(col("message_id").isNotNull()).groupBy(
            tree, col("message_id").alias("node")
        )
        nodes = keep(
            named.agg(F.min(content).alias("content")).select(
                "tree", "node", "content.*"
            ),
            "messages",
        )
        paths = _root_to_leaf_paths(nodes, stage)

        scored = paths.join(nodes.select("tree", "node", "score"), ["tree", "node"])
        leaves = scored.groupBy("tree", "leaf").agg(
            avg("score").alias("score"), F.max("distance").alias("depth")
        )
        ranking = Window.partitionBy("tree").orderBy(
            desc_nulls_last("score"), desc("depth"), "leaf"
        )
        chosen = leaves.withColumn("branch", row_number().over(ranking))
        if branches is not None:
            chosen = chosen.filter(col("branch") <= branches)
        steps = keep(paths.join(chosen, ["tree", "leaf"]), "branches")

    return steps.join(nodes.drop("score"), ["tree", "node"]).select(
        "tree.conv_id",
        "branch",
        col("score").cast("double"),
        (col("depth") - col("distance")).alias("position"),
        "role",
        "text",
    )


def format_conversations(messages: DataFrame, *, branches: int | None = 1) -> DataFrame:
    """One row for each of the `best_branches`: ``conv_id``, ``branch``, ``score``, ``formatted`` and ``loss_spans``.

    ``formatted`` follows `chat_template`, and must fit in one row. ``loss_spans`` has the ``start`` and ``end``
    of each assistant text in it, in code points from 0.
    """
    role = col("role")
    turns = select_best_branches(messages, branches=branches).withColumns(
        {
            "opener": chat_template.opening_marker(role),
            "text": chat_template.escape(col("text")),
        }
    )
    turn = concat("opener", "text", chat_template.closing_marker(role))
    in_order = Window.partitionBy("conv_id", "branch").orderBy("position")
    start = (
        len(chat_template.BOS_TOKEN)
        + F.sum(length(turn)).over(in_order)
        - length(turn)
        + length("opener")
    )
    span = when(
        role == "assistant",
        struct(start.alias("start"), (start + length("text")).alias("end")),
    )
    placed = turns.withColumn(
        "part", struct("position", turn.alias("turn"), span.alias("span"))
    )

    parts = sort_array(collect_list("part"))
    return placed.groupBy("conv_id", "branch", "score").agg(
        concat(lit(chat_template.BOS_TOKEN), array_join(parts["turn"], "")).alias(
            "formatted"
        ),
        array_compact(parts["span"]).alias("loss_spans"),
    )


def _null_to_empty(name: str) -> Column:
    return coalesce(col(name), lit("")).alias(name)


def _root_to_leaf_paths(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Each ``leaf`` with every ``node`` on the way to its root, and their ``distance``.

    One table holds the paths so far and, for every node, a jump to its ancestor ``stride`` replies up.
    Joining it to its own jumps doubles the length of both, so a depth of a million takes twenty joins.
    """
    ids = nodes.select("tree", "node")
    replies = nodes.select(
        "tree", col("node").alias("origin"), col("parent_id").alias("node")
    )
    jumps = replies.join(ids, ["tree", "node"], "semi").withColumn(
        "distance", lit(None).cast("long")
    )
    leaves = ids.join(
        replies.select("tree", "node").distinct(), ["tree", "node"], "anti"
    )
    links = stage(
        jumps.unionByName(
            leaves.withColumns({"origin": col("node"), "distance": lit(0)})
        )
    )

    stride, unfinished = 1, None
    while True:
        jumps = links.filter("distance IS NULL")
        paths = links.filter("distance IS NOT NULL")
        before, unfinished = unfinished, jumps.count()
        # Each pass ends some jumps at their roots. Once none ends any more, the rest circle a loop.
        if unfinished in (0, before):
            rooted = (
                paths.join(jumps, ["tree", "origin"], "anti") if unfinished else paths
            )
            return rooted.withColumnRenamed("origin", "leaf")
        onward = jumps.select(
            "tree", col("origin").alias("node"), col("node").alias("ancestor")
        )
        longer = links.join(onward, ["tree", "node"]).select(
            "tree",
            "origin",
            col("ancestor").alias("node"),
            (col("distance") + stride).alias("distance"),
        )
        links = stage(paths.unionByName(longer))
        stride = 2 * stride
