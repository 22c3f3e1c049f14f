"""Training conversations from reply trees.

Messages answer other messages, so a discussion is a tree and each way from
its first message to one without an answer is a conversation.  Joins of the
messages with themselves find, for every message, the one 1, 2, 4, ...
steps above it; from these jumps each leaf gathers its whole way in a
number of joins that grows with the logarithm of its length.  The branches
of a tree are ranked by score, and each chosen one becomes one text.

In the text a turn reads ``<|role|>``, a line break, the message, ``</s>``
and a line break.  A backslash is put into whatever looks like a control
string inside a message, and into one that has backslashes there already,
so reading back takes away exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourfold.llm.ranking import numbered
from hourfold.llm.tables import stored

TURN_END = "</s>\n"
ROLE_END = "|>\n"
# Control strings of this template and of others that models are trained with: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def branches(messages: DataFrame) -> DataFrame:
    """Every way from a root to a leaf: ``leaf``, and each message ``id`` on it with its ``distance`` above the leaf.

    ``messages`` have ``id`` and ``parent``.  One whose parent is null or
    missing is a root; messages that answer each other in a circle have no
    root or leaf, and are left out unless a leaf hangs on them.
    """
    known = messages.select(F.col("id").alias("parent"))
    jumps = [stored(messages.select("id", "parent").join(known, "parent").select("id", F.col("parent").alias("up")), "jumps")]
    # A way is no longer than there are messages: a circle would never end.
    longest = messages.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) <= longest:
        further = jumps[-1].select(F.col("id").alias("up"), F.col("up").alias("top"))
        jumps.append(stored(jumps[-1].join(further, "up").select("id", F.col("top").alias("up")), "jumps"))
    answered = jumps[0].select(F.col("up").alias("id"))
    ways = messages.select("id").join(answered, "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("distance"))
    for power in range(len(jumps) - 1, -1, -1):
        here = F.struct("id", "distance")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("distance") + (1 << power)).alias("distance")))
        ways = ways.join(jumps[power], "id", "left").select("leaf", F.inline(F.array_compact(F.array(here, above))))
    return ways


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the branches of every reply tree as conversations.

    ``messages`` have ``tree``, ``id`` (unique), ``parent``, ``role``,
    ``text`` and ``score``.  A branch scores the mean of its messages, where
    null counts 0; ties go to the smaller leaf.  With ``best``, only so many
    branches of a tree are kept.  Returns ``tree``, ``branch`` (its place,
    from 0) and ``parts``, whose texts make up the conversation in order;
    ``loss`` marks the texts to learn from, those of the assistant.

    A null text or role is empty.  An empty table gives an empty result.
    """
    ways = stored(branches(messages), "branches")
    scored = ways.join(messages.select("id", "tree", "score"), "id")
    leaves = scored.groupBy("leaf").agg(F.max("tree").alias("tree"), F.avg(F.coalesce("score", F.lit(0))).alias("score"))
    ranked = numbered(leaves, ["tree"], [F.col("score").desc(), F.col("leaf")], "branch")
    if best is not None:
        ranked = ranked.where(F.col("branch") < best)
    said = messages.select("id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = ways.join(ranked.select("leaf", "tree", "branch"), "leaf").join(said, "id")
    return _formatted(turns, ["tree", "branch"])


def _formatted(turns: DataFrame, key: list[str]) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", escape(F.col("text")).alias("text"))))

    def parts(turn: Column) -> Column:
        trained = turn["role"] == TRAINED_ROLE
        opened = F.concat(F.lit("<|"), F.url_encode(turn["role"]), F.lit(ROLE_END))
        texts = [(opened, F.lit(False)), (turn["text"], trained), (F.lit(TURN_END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in texts])

    return turns.groupBy(*key).agg(ordered.alias("turns")).select(*key, F.flatten(F.transform("turns", parts)).alias("parts"))


def full_text(parts: Column) -> Column:
    """The conversation as the model sees it."""
    return F.array_join(parts["text"], "")


def trained_text(parts: Column) -> Column:
    """What the loss mask covers, as it was written."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, TURN_END), lambda turn: turn != "")

    def turn(text: Column) -> Column:
        role = F.substring_index(text, ROLE_END, 1)
        said = text.substr(F.length(role) + len(ROLE_END) + 1, F.length(text))
        return F.struct(F.url_decode(role.substr(F.lit(3), F.length(role))).alias("role"), unescape(said).alias("text"))

    return F.transform(turns, turn)


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before it.

    Turns that repeat or are null follow each other by role and text, nulls
    first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered_turns = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("number"))

    def name(number: Column) -> Column:
        return F.struct(F.col("conv_id").alias("conv"), number.alias("number"))

    parent = F.when(F.col("number") > 1, name(F.col("number") - 1))
    return numbered_turns.select(F.col("conv_id").alias("tree"), name(F.col("number")).alias("id"), parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as one training text, read back and summed up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask, and ``formatted_chars``.
    """
    made = format_reply_trees(stored(threads(conversations), "threads"))
    read = made.select(F.col("tree").alias("conv_id"), full_text(F.col("parts")).alias("formatted"), trained_text(F.col("parts")).alias("trained"))
    turns = read.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
