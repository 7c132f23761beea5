"""Reply trees to training conversations.

Messages answer one another and form trees. Iterative self-joins double the
distance that each message sees towards its root, so a tree of depth d takes
about log2(d) joins; small trees leave the joins early. Branches, the paths from root to leaf, are ranked by the mean
score of their messages, and every chosen branch becomes one formatted
conversation with a mask over what the assistant says.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import stage

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# First characters of strings that common chat templates give a meaning.
CONTROL = r"([<\[])(?=\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>|/?SYS>>)"


def escape(text: Column) -> Column:
    """Double every backslash, and put one inside every control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def transcript_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each turn answers the one before.

    Turns are ordered by turn, role and text. Without scores all branches rank alike.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node")).select(
        "*", (F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))


def _nodes(messages: DataFrame) -> DataFrame:
    """Messages with a number in their tree (``at``), that of what they answer (``up``) and the tree's size.

    A parent that is missing, or not earlier than its reply, leaves a root. Of
    messages that share a node id, the first is the one that replies answer.
    """
    order = Window.partitionBy("conv_id").orderBy("node", "role", "text")
    rows = messages.select("conv_id", "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    rows = rows.withColumns({"at": F.row_number().over(order), "tree": F.count("*").over(Window.partitionBy("conv_id"))})
    rows = stage(rows, "chat-nodes")
    firsts = rows.groupBy(F.col("conv_id").alias("c"), F.col("node").alias("p")).agg(F.min("at").alias("up"))
    joined = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("p")), "left")
    return joined.select("conv_id", "at", F.when(F.col("up") < F.col("at"), F.col("up")).alias("up"), "tree", "role", "text", "score")


def choose_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best branches.

    Returns conv_id, branch (from 1, best first), depth (from 0), role and text.
    """
    nodes = stage(_nodes(messages), "chat-tree")
    # Table k sees 2 ** k messages up. A tree with no more messages than that is done and goes no further.
    hops = [nodes.select("conv_id", "at", "up", F.col("score").alias("total"), F.lit(1).alias("size"), "tree")]
    far = [F.col(c).alias(f"far_{c}") for c in ("conv_id", "at", "up", "total", "size")]
    while hops[-1].filter("up is not null").limit(1).count():
        deep = hops[-1].filter(F.col("tree") > 2 ** (len(hops) - 1))
        longer = deep.join(deep.select(*far), F.col("conv_id").eqNullSafe(F.col("far_conv_id")) & (F.col("up") == F.col("far_at")), "left")
        hops.append(stage(longer.select(
            "conv_id", "at", F.col("far_up").alias("up"), (F.col("total") + F.coalesce("far_total", F.lit(0.0))).alias("total"),
            (F.col("size") + F.coalesce("far_size", F.lit(0))).alias("size"), "tree"), "chat-hops"))
    last = len(hops) - 1
    whole = reduce(DataFrame.union, [hop.filter(F.col("tree") <= 2**k) for k, hop in enumerate(hops[:-1])] + hops[-1:])
    answered = nodes.filter("up is not null").select(F.col("conv_id").alias("c"), F.col("up").alias("u")).distinct()
    leaves = whole.join(answered, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("u")), "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("size")), F.desc("size"), "at")
    leaves = stage(leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
                   .select("conv_id", "branch", "at", F.least(F.ceil(F.log2("tree")), F.lit(last)).alias("hops")), "chat-leaves")
    path = leaves.filter(F.col("hops") == last).drop("hops")
    for k in reversed(range(last)):
        step = hops[k].filter("up is not null").select(F.col("conv_id").alias("c"), F.col("at").alias("a"), "up")
        path = (path.join(step, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("a")), "left")
                .select("conv_id", "branch", F.explode(F.filter(F.array("at", "up"), lambda x: x.isNotNull())).alias("at"))
                .union(leaves.filter(F.col("hops") == k).drop("hops")))
    told = nodes.select(F.col("conv_id").alias("c"), F.col("at").alias("a"), "role", "text")
    order = Window.partitionBy("conv_id", "branch").orderBy("at")
    return (path.join(told, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("a")))
            .select("conv_id", "branch", (F.row_number().over(order) - 1).alias("depth"), "role", "text"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen branch of every reply tree.

    ``messages`` has conv_id, node, parent, role, text and score; node ids grow
    in the order of the conversation. Returns conv_id, branch, ``formatted`` and
    ``loss_spans``: start and length, in code points of ``formatted``, of every
    text of the assistant.

    A null text or role is empty, a null score is 0, and rows with a null conv_id
    form one tree. Repeated rows are messages of their own. Other columns are
    ignored; an empty table gives an empty result.
    """
    turns = choose_branches(messages, branches)
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    turns = turns.withColumns({"head": head, "body": escape(F.coalesce("text", F.lit("")))})
    before = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("begin", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("piece"), "role",
                    F.struct(F.col("begin").alias("start"), F.length("body").cast("long").alias("length")).alias("span"))
    grouped = turns.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id", "branch", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["span"]).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``loss_text``."""
    pattern = F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n")
    roles, texts = (F.regexp_extract_all("formatted", pattern, F.lit(k)) for k in (1, 2))
    turns = F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")),
                        lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})
