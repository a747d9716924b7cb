"""Chat formatting: reply trees become conversations with a loss mask.

Messages of a discussion form trees: several replies may answer one message. Each
round of self-joins doubles how far up a message can see, so paths of any depth are
known after a logarithmic number of joins. Branches are ranked by the mean score of
their messages; the best ones of each tree are laid out from root to leaf and
formatted as one conversation each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Break up control strings: ``<|`` becomes ``<\\|``, and so on with one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and the character ranges that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body.removesuffix(f"{END}\n"))))
    return turns


def read_learned(formatted: str, spans: list[tuple[int, int]]) -> str:
    """All text under the loss mask, as it was before formatting."""
    return "".join(unescape(formatted[start:end]) for start, end in spans)


def _format(table: pa.Table) -> pa.Table:
    rows = sorted(zip(table["height"].to_pylist(), table["role"].to_pylist(), table["text"].to_pylist(), strict=True), key=lambda r: -r[0])
    text, spans = format_turns([(role or "", body or "") for _, role, body in rows])
    ranges = [{"start": a, "end": b} for a, b in spans]
    return pa.table(
        {
            "tree": pa.array([table["tree"][0].as_py()], pa.int64()),
            "leaf": pa.array([table["leaf"][0].as_py()], pa.int64()),
            "n_turns": pa.array([len(rows)], pa.int64()),
            "formatted": [text],
            "learned": pa.array([ranges], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }
    )


def _ancestors(nodes: DataFrame) -> Iterator[DataFrame]:
    """Tables (tree, node, up, n, total): the message 2**r levels up, and count and score of the messages before it."""
    level = stored(nodes, "replies")
    largest = level.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while True:
        yield level
        # Only a ring of replies leads further up than its tree has messages.
        if reach > largest or level.where("up IS NOT NULL").isEmpty():
            return
        above = level.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("n").alias("n2"), F.col("total").alias("total2"))
        # Messages that see their root already are done; only the others look further up.
        further = level.join(above, ["tree", "up"]).select(
            "tree",
            "node",
            F.col("up2").alias("up"),
            (F.col("n") + F.col("n2")).alias("n"),
            (F.col("total") + F.col("total2")).alias("total"),
        )
        level = stored(level.where("up IS NULL").unionByName(further), "replies")
        reach *= 2


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learned = [], []
        for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turns.append([{"role": role, "text": text} for role, text in read_turns(formatted)])
            learned.append(read_learned(formatted, [(s["start"], s["end"]) for s in spans]))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(turns, kind), pa.array(learned, pa.string()), batch.column(1)], ["tree", "turns", "learned", "formatted"]
        )


def read_conversations(conversations: DataFrame) -> DataFrame:
    """Formatted conversations taken apart again: (tree, turns, learned, formatted), ``learned`` being all text to learn."""
    rows = conversations.select("tree", "formatted", "learned")
    return rows.mapInArrow(_read_back, "tree long, turns array<struct<role:string,text:string>>, learned string, formatted string")


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of every tree as conversations: (tree, leaf, n_turns, formatted, learned).

    ``messages`` has ``tree``, ``node`` (both long), ``parent``, ``role``, ``text`` and
    ``score``; other columns are ignored. A message whose parent is null or not in its
    tree is a root. Branches rank by mean score, then length, then smaller leaf; a
    null score counts as 0. ``learned`` lists the character ranges of the
    assistant's texts. Null texts and roles are empty. Messages without a tree or
    node are no part of any path, of rows that repeat a node one is used, and replies
    in a ring have no root and give no branch.
    """
    known = messages.where("tree IS NOT NULL AND node IS NOT NULL").select("tree", "node", "parent", "role", "text", "score")
    chosen = F.min(F.struct("parent", "role", "text", "score"))
    known = stored(known.groupBy("tree", "node").agg(chosen.alias("m")).select("tree", "node", "m.*"), "messages")
    parents = known.select("tree", F.col("node").alias("parent"), F.lit(True).alias("present"))
    linked = known.drop("text", "role").join(parents, ["tree", "parent"], "left")
    nodes = linked.select(
        "tree",
        "node",
        F.when(F.col("present"), F.col("parent")).alias("up"),
        F.lit(1).cast("long").alias("n"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    levels = list(_ancestors(nodes))
    answered = levels[0].select("tree", F.col("up").alias("node")).where("node IS NOT NULL")
    leaves = levels[-1].where("up IS NULL").join(answered, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), F.desc("n"), "node")
    leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    for r in range(len(levels) - 2, -1, -1):
        above = levels[r].where("up IS NOT NULL").select("tree", "node", "up")
        higher = paths.join(above, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), F.col("height") + 2**r)
        paths = stored(paths.unionAll(higher), "paths")
    texts = paths.join(known.select("tree", "node", "role", "text"), ["tree", "node"])
    schema = "tree long, leaf long, n_turns long, formatted string, learned array<struct<start:long,end:long>>"
    return texts.select("tree", "leaf", "height", "role", "text").groupBy("tree", "leaf").applyInArrow(_format, schema)
