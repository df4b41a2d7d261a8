"""Chat transcripts from reply trees.

Messages that reply to each other form trees.  Self-joins that double their reach
each round list every path from a root to a leaf; the paths of a tree are ranked by
their messages' scores, and each chosen path becomes one transcript with the spans
that a model should learn to write.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.sinks import materialise

#: The role whose texts carry the loss.
ANSWERING = "assistant"
#: What opens and closes a turn, and what other chat formats read as such.
_CONTROL = re.compile(r"\\|<(?=/?s>|\|)|\[(?=/?INST\])|<(?=</?SYS>>)")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b", "\n": "\\n"}
_PLAIN = {"\\": "\\", "l": "<", "b": "[", "n": "\n"}
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without control strings; `unescape` gives it back."""
    return _CONTROL.sub(lambda found: _ESCAPES[found[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: _PLAIN[found[1]], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The transcript of (role, text) turns, and the starts and lengths of the spans with loss."""
    parts, starts, lengths, size = [], [], [], 0
    for role, text in turns:
        head, body = "<s>" + escape(role).replace("\n", "\\n") + "\n", escape(text)
        if role == ANSWERING:
            starts.append(size + len(head))
            lengths.append(len(body))
        parts += [head, body, "</s>\n"]
        size += len(head) + len(body) + 5
    return "".join(parts), starts, lengths


def parse_turns(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a transcript."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(transcript)]


def replies_in_order(messages: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """Plain conversations as reply trees: each message of a `tree` answers the one before.

    Returns `tree_id`, `node`, `parent`, `role`, `text` and `score`; rows without a tree are left out.
    """
    place = F.row_number().over(Window.partitionBy(tree).orderBy(*order)).cast("long")
    return (messages.where(F.col(tree).isNotNull()).withColumn("_node", place)
            .select(F.col(tree).alias("tree_id"), F.col("_node").alias("node"),
                    F.when(F.col("_node") > 1, F.col("_node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def reply_paths(messages: DataFrame) -> DataFrame:
    """`tree_id`, `leaf`, `node` and `above` (steps up from the leaf) of every root-to-leaf path.

    A message whose parent is null or missing is a root.  Messages that reply to each other
    in a circle have no root and are left out.
    """
    nodes = messages.select("tree_id", "node", "parent").dropDuplicates(["tree_id", "node"])
    known = nodes.select("tree_id", F.col("node").alias("parent"))
    links = materialise(nodes.join(known, ["tree_id", "parent"], "left_semi").select("tree_id", "node", "parent"))
    parents = links.select("tree_id", F.col("parent").alias("node")).distinct()
    paths = materialise(nodes.join(parents, ["tree_id", "node"], "left_anti")
                        .select("tree_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")))
    most = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    up, reach = links, 1
    while reach <= most:
        higher = paths.join(up, ["tree_id", "node"]).select("tree_id", "leaf", F.col("parent").alias("node"),
                                                            (F.col("above") + reach).alias("above"))
        paths = materialise(paths.union(higher))
        further = up.select("tree_id", F.col("node").alias("parent"), F.col("parent").alias("_further"))
        up = materialise(up.join(further, ["tree_id", "parent"]).select("tree_id", "node", F.col("_further").alias("parent")))
        reach *= 2
    roots = nodes.join(links, ["tree_id", "node"], "left_anti").select("tree_id", "node")
    rooted = paths.join(roots, ["tree_id", "node"], "left_semi").select("tree_id", "leaf").distinct()
    return paths.join(rooted, ["tree_id", "leaf"], "left_semi")


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The transcripts of the best paths of each reply tree.

    `messages` has `tree_id`, `node` (unique in its tree), `parent`, `role`, `text` and `score`.
    A path's score is the mean of its messages' scores, nulls as 0; equal paths go by leaf.  Null
    roles and texts count as empty.  Returns `tree_id`, `path_rank` (from 1), `path_score`, `transcript`,
    `loss_starts` and `loss_lengths`, in code points.
    """
    turn = F.struct((-F.col("above")).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    told = reply_paths(messages).join(messages.drop("parent").dropDuplicates(["tree_id", "node"]), ["tree_id", "node"])
    scores = told.groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf")
    chosen = scores.withColumn("path_rank", F.row_number().over(order)).where(F.col("path_rank") <= paths_per_tree)
    whole = (told.join(chosen, ["tree_id", "leaf"]).groupBy("tree_id", "path_rank", "path_score")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))

    def transcribe(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns(list(zip(*pair))) for pair in zip(roles, texts)],
                            columns=["transcript", "loss_starts", "loss_lengths"])

    made = F.pandas_udf(transcribe, "transcript string, loss_starts array<long>, loss_lengths array<long>")
    return (whole.withColumn("made", made("turns.role", "turns.text"))
            .select("tree_id", "path_rank", "path_score", "made.*"))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests read back from the transcripts of `conversations`.

    `conversations` has `conv_id`, `turn`, `role` and `text`; equal turns go by role and text.
    """
    from hashlib import sha256

    def read_back(transcripts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for transcript, own_starts, own_lengths in zip(transcripts, starts, lengths):
            turns = parse_turns(transcript)
            learnt = "".join(unescape(transcript[start:start + length]) for start, length in zip(own_starts, own_lengths))
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), sha256(told.encode()).hexdigest(), len(learnt),
                         sha256(learnt.encode()).hexdigest(), len(transcript)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    messages = replies_in_order(conversations, "conv_id", [F.col("turn"), F.col("role"), F.col("text")])
    digest = F.pandas_udf(read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                     "formatted_chars long")
    return (format_conversations(materialise(messages)).withColumn("read", digest("transcript", "loss_starts", "loss_lengths"))
            .select(F.col("tree_id").alias("conv_id"), "read.*"))
