"""Merkle manifest: one digest vouches for every row of a dataset.

Each row is a leaf. The leaves of a group are hashed in runs of ``width`` up to one
subroot, and the subroots of all groups up to the root. A row is checked against the
root with the digests of its siblings alone.

Every level is an equijoin of its nodes with themselves: a node goes to the indices
of its siblings, which follow from its own place. Then the first node of each run
emits the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import stage
from saleslake.operators.numbering import number_rows


def combined(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text; NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    return combined(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` (tree, place, size, hash) with the digests of the run's other nodes, ``left`` and ``right``."""
    slot = F.col("place") % width
    shifts = F.sequence(F.lit(1), F.lit(width - 1))
    sent = nodes.select(
        "tree", F.explode(F.transform(shifts, lambda k: F.col("place") - slot + (slot + k) % width)).alias("place"),
        "size", F.struct(slot.alias("slot"), "hash").alias("sibling"),
    ).where("place < size").drop("size")
    met = nodes.join(sent, ["tree", "place"], "left").groupBy("tree", "place", "size", "hash")

    def digests(wanted) -> Column:
        own = F.transform(F.filter("siblings", wanted), lambda s: F.hex(s["hash"]))
        return F.unhex(F.array_join(own, "")).alias("left" if wanted is before else "right")

    def before(s: Column) -> Column:
        return s["slot"] < slot

    def after(s: Column) -> Column:
        return s["slot"] > slot

    siblings = met.agg(F.sort_array(F.collect_list("sibling")).alias("siblings"))
    return siblings.select("tree", "place", "size", "hash", digests(before), digests(after))


def _text(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def hash_trees(leaves: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Hash each tree of ``leaves`` (tree, place, size, hash) up to one node.

    Returns the last nodes (tree, hash) and, for every leaf of a tree with more than one, its
    ``path`` (tree, place, path): ``left`` and ``right`` siblings of each level, from below.
    """
    levels, tops, nodes = [], [], leaves
    while True:
        tops.append(nodes.where("size = 1").select("tree", "hash"))
        if nodes.where("size > 1").isEmpty():
            break
        level = stage(_with_siblings(nodes.where("size > 1"), width), "manifest-level")
        levels.append(level)
        nodes = level.where(F.col("place") % width == 0).select(
            "tree", F.floor(F.col("place") / width).alias("place"), F.ceil(F.col("size") / width).alias("size"),
            F.unhex(combined(_text("hash"), _text("right"))).alias("hash"),
        )
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    step = F.array(F.struct("left", "right"))
    paths = None
    for level in reversed(levels):
        own = level.select("tree", "place", step.alias("path"))
        if paths is not None:
            above = paths.select("tree", F.col("place").alias("run"), F.col("path").alias("rest"))
            own = own.withColumn("run", F.floor(F.col("place") / width)).join(above, ["tree", "run"], "left").select(
                "tree", "place", F.concat("path", F.coalesce("rest", F.slice("path", 1, 0))).alias("path")
            )
        paths = own
    if paths is None:
        paths = leaves.limit(0).select("tree", "place", F.array(F.struct(F.col("hash").alias("left"), F.col("hash").alias("right"))).alias("path"))
    return found, paths


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", width: int = 8) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings from the leaf to the root.

    ``leaf`` holds each row's digest (see ``row_digest``). Rows of one ``group`` form a tree in
    ascending ``order``, then by digest; equal rows are leaves of their own. Groups are
    ordered by value. NULL is a group and a value like any other and comes first. Columns of
    ``rows`` with the names of the three new ones are replaced; no rows give an empty manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    rows = rows.select(F.struct(*kept).alias("row"))
    keys = [F.col(f"row.`{c}`").asc_nulls_first() for c in (group, *order, leaf)]
    placed = number_rows(rows, keys, "at")
    sizes = placed.groupBy(F.col(f"row.`{group}`").alias("name")).agg(F.count("*").alias("size"), F.min("at").alias("first"))
    trees = stage(number_rows(sizes, [F.col("name").asc_nulls_first()], "tree"), "manifest-groups")
    leaves = stage(
        placed.join(trees, placed[f"row.`{group}`"].eqNullSafe(trees["name"]))
        .select("row", "tree", (F.col("at") - F.col("first")).alias("place"), "size", F.unhex(f"row.`{leaf}`").alias("hash")),
        "manifest-leaves",
    )
    subroots, below = hash_trees(leaves.drop("row"), width)
    subroots = stage(subroots, "manifest-subroots")
    count = F.lit(subroots.count())
    roots, above = hash_trees(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), count.alias("size"), "hash"), width)
    tops = subroots.crossJoin(roots.select(F.col("hash").alias("root"))).join(
        above.select(F.col("place").alias("tree"), F.col("path").alias("above")), "tree", "left"
    )
    tops = stage(tops, "manifest-tops")
    none = F.slice(F.array(F.struct(F.col("hash").alias("left"), F.col("hash").alias("right"))), 1, 0)
    return (
        leaves.select("row", "tree", "place")
        .join(below, ["tree", "place"], "left")
        .join(tops, "tree")
        .select(
            "row.*", _text("hash").alias("subroot"), _text("root").alias("root"),
            F.concat(F.coalesce("path", none), F.coalesce("above", none)).alias("path"),
        )
    )


def proof_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings on the way to the root."""
    steps = F.transform(path, lambda s: F.concat(_text(s["left"]), _text(s["right"])))
    return F.sha2(F.array_join(steps, ""), 256)


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a row's digest and its siblings lead to; a changed row misses the true one."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, s: combined(_text(s["left"]), below, _text(s["right"])))
