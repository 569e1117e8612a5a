"""The trie of shared beginnings of conversations, with totals over all subtrees.

A node is a distinct sequence of first turns. A prefix is known by the exclusive or of 128-bit hashes of
its turns, each taken with its place, so a window over a conversation gives the keys of all its prefixes.

Totals rise through bands of BAND levels. Each node adds its values to its ancestors in its own band, so
that the band's top nodes know their part; these top nodes are a trie of their own with a BAND-th of the
depth, whose bands are treated likewise until one band is left. On the way back, the completed totals
of each band's top nodes are added to the nodes in the band above them. So a node gives at most BAND
rows, and the number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.ordered_digest import ordered_digest
from cohortkit.llm.scratch import rewritten
from cohortkit.operators.skew import hot_keys, salted_join

BAND = 16
#: Ids that differ in this many last bits only are joined into one text before all are hashed in order.
ID_BITS = 9
WORD = r"[^\x20\x09-\x0D]+"


def _node(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, its ``parent``, ``is_last`` and ``words`` of each beginning of each conversation.

    The empty beginning has depth 0. Turns of equal place are in order of role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    parts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    numbered = turns.where("conv_id is not null").select("conv_id", "turn", *parts).withColumn("depth", F.row_number().over(in_order))
    hashed = numbered.select(
        "*", *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"h{seed}") for seed in (1, 2)),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    keyed = hashed.select(
        "*", F.bit_xor("h1").over(so_far).alias("high"), F.bit_xor("h2").over(so_far).alias("low"),
        F.lead("depth").over(in_order).isNull().alias("is_last"),
    )

    def beginning(depth, node, parent, is_last, words):
        names = {"depth": depth, "node": node, "parent": parent, "is_last": is_last, "words": words}
        return F.struct(*(column.alias(name) for name, column in names.items()))

    above = _node(F.col("high").bitwiseXOR(F.col("h1")), F.col("low").bitwiseXOR(F.col("h2")))
    own = beginning(F.col("depth"), _node(F.col("high"), F.col("low")), above, F.col("is_last"), F.col("words"))
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    no_parent, no_words = F.lit(None).cast("struct<high:bigint,low:bigint>"), F.lit(0).cast("long")
    empty = beginning(F.lit(0), root, no_parent, F.lit(False), no_words)
    each = F.explode(F.when(F.col("depth") == 1, F.array(empty, own)).otherwise(F.array(own)))
    found = rewritten(keyed.select("conv_id", each.alias("beginning")).select("conv_id", "beginning.*"), "trie-paths")
    if conversations is None:
        return found
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    without = ids.join(found.where("depth = 0"), "conv_id", "left_anti")
    return found.unionByName(without.select("conv_id", beginning(F.lit(0), root, no_parent, F.lit(True), no_words).alias("b")).select("conv_id", "b.*"))


def _level(paths: DataFrame, step: int) -> DataFrame:
    """Nodes at multiples of ``step`` levels, each with the nodes above it, nearest first.

    These are the ones in its band; for the top node of a band, those of the whole band above.
    """
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, -1)
    place = (F.col("depth") / step).cast("int") % BAND
    listed = paths.where(F.col("depth") % step == 0).select("node", "depth", F.collect_list("node").over(before).alias("above"))
    size = F.when(place == 0, F.lit(BAND)).otherwise(place)
    nodes = listed.groupBy("node", "depth").agg(F.first("above").alias("above"))
    return nodes.select("node", (place == 0).alias("is_top"), F.slice(F.reverse("above"), 1, size).alias("above"))


def _raised(values: DataFrame, names: list[str]) -> DataFrame:
    """The values of nodes summed up at the nodes in ``above``."""
    return values.select(F.explode("above").alias("node"), *names)


def _sum(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(name).alias(name) for name in names))


def subtree_totals(paths: DataFrame, values: DataFrame, names: list[str], longest: int) -> DataFrame:
    """``node`` and the sums of the columns ``names`` of ``values`` over the subtree of each node.

    ``paths`` has ``conv_id``, ``depth`` and ``node`` of all beginnings, ``values`` one row for each node.
    """
    levels, step = [], 1
    while True:
        nodes = _level(paths, step)
        own = nodes.join(values, "node")
        inside = own.select("node", *names).unionByName(_raised(own.where("not is_top"), names))
        partial = rewritten(_sum(inside, names).join(nodes, "node"), "trie-band")
        levels.append(partial)
        step *= BAND
        if step > longest:
            break
        values = partial.where("is_top").select("node", *names)
    complete = levels.pop().select("node", *names)
    while levels:
        lower = levels.pop()
        # Top nodes carry their completed totals to all nodes on their way up to the next top node.
        tops = complete.join(lower.where("is_top").select("node", "above"), "node")
        rest = lower.select("node", *names).unionByName(_raised(tops, names))
        complete = rewritten(_sum(rest, names), "trie-totals")
    return complete


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (their order, null first), ``role`` and ``text``; other columns are
    ignored, null roles and texts are empty, and repeated rows are turns of their own. ``conversations``
    may name ids without turns; they belong to the root. Rows without ``conv_id`` belong to no
    conversation. Without conversations there is no node.

    ``conv_id`` is the smallest id that begins so, ``parent_conv_id`` that of the node above. ``n_convs``
    counts the conversations, ``n_children`` and ``n_leaves`` the nodes directly below and the childless ones
    in the subtree, ``saved_tokens`` the words that need no second processing in it, and ``ends_sha256``
    is the digest of the ids that end here.
    """
    paths = prefixes(turns, conversations)
    nodes = rewritten(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("parent").alias("parent"), F.min("words").alias("words"), F.count_if("is_last").alias("n_ends"),
    ), "trie-nodes")
    longest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select(
        "node", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = subtree_totals(paths, values, ["n_leaves", "saved_tokens"], longest)

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = salted_join(nodes, parents.drop("n_children"), "parent", hot_keys(parents, "parent", "n_children"), ["conv_id", "depth"], "left")

    some = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = paths.where("is_last").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(some.alias("ids"))
    digests = ordered_digest(ends.select("node.high", "node.low", "part", "ids"), ["high", "low"], ["part"], "ids", ",")
    digests = digests.select(_node(F.col("high"), F.col("low")).alias("node"), "sha256")
    return below.join(totals, "node").join(children, "node", "left").join(digests, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
