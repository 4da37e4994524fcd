"""A Merkle manifest of a data set: one root digest for all rows, and a short proof for each.

Every row has a leaf digest.  Within each group (such as a language) leaves are ordered and every
``FANOUT`` consecutive ones have a parent, whose digest is that of theirs in a row, and so on up
to the group's subroot.  The subroots, in the order of their groups, have parents of the same
kind up to the root.  Whoever has a row and the digests beside its path can recompute the root.

A level is one aggregation: the children of a parent are spread into ``FANOUT`` columns by their
slot.  All columns in a row give the parent's digest, all but a child's own its siblings.  On the way
back down, paths are handed on from parents to children, so only the lowest level is
as large as the table.  Rows get their places by a distributed sort, so no group
has to fit into one task.

Null groups come first, and so do null keys within a group; rows with equal keys are ordered by their
digests and each keep a place of their own.  A group with one row has its leaf as subroot, and
a single group's subroot is the root.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.llm.batches import stored

FANOUT = 8
_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes, so that no two rows read the same; ``-`` stands for null."""
    text = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with their place (from 0) within ``group`` by ``key`` and ``leaf``, and the group's size."""
    order = ["group", "key", "leaf"]
    # Ids rise within a partition, and so do partitions.  They are stored, as another run might cut partitions elsewhere.
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("id", 33)
    runs = sorted_rows.groupBy("group", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    # A group has at most one run in each partition, so no window sees more rows than there are partitions.
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = runs.select("group", "part", F.sum("rows").over(whole).alias("size"), (before - F.col("first")).alias("shift"))
    placed = sorted_rows.withColumn("part", part).join(firsts, ["group", "part"])
    return placed.withColumn("position", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _slot(n: int) -> str:
    return f"slot{n}"


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent with its children in slot columns; ``nodes`` has group, position, size and child."""
    slots = [F.max(F.when(F.col("position") % FANOUT == n, F.col("child"))).alias(_slot(n)) for n in range(FANOUT)]
    parents = nodes.filter("size > 1").groupBy("group", F.floor(F.col("position") / FANOUT).alias("position"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
    return parents.withColumn("digest", digest(F.concat_ws("", *(F.col(f"{_slot(n)}.digest") for n in range(FANOUT)))))


def _children(parents: DataFrame) -> DataFrame:
    """Each child of parents that have their path: group, position, child, path and the root columns."""
    beside = lambda slots: F.concat_ws("", *(F.col(f"{_slot(n)}.digest") for n in slots))
    children = [
        F.struct(
            (F.col("position") * FANOUT + n).alias("position"), F.col(_slot(n)).alias("child"),
            F.concat(F.array(F.struct(beside(range(n)).alias("before"), beside(range(n + 1, FANOUT)).alias("after"))), "path").cast(_PATH).alias("path"),
        )
        for n in range(FANOUT)
    ]
    found = parents.select("group", "subroot", "root", F.explode(F.array(*children)).alias("found")).select("group", "subroot", "root", "found.*")
    return found.filter(F.col("child").isNotNull())


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Parents level by level, from those of the leaves up to where every group has one node."""
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels = []
    while size > 1:
        below = levels[-1].select("group", "position", "size", F.struct("digest").alias("child")) if levels else leaves
        levels.append(stored(_parents(below), "manifest-level"))
        size = -(-size // FANOUT)
    return levels


def _subroots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    nodes = leaves.filter("size = 1").select("group", F.col("child.digest").alias("subroot"))
    for level in levels:
        nodes = nodes.unionByName(level.filter("size = 1").select("group", F.col("digest").alias("subroot")))
    return nodes


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """child, path, subroot and root of each leaf; ``tops`` has each group's subroot, with its path and root."""
    paths = None
    columns = ["group", "position", "path", "subroot", "root"]
    for level in reversed(levels):
        own = level.filter("size = 1").select("group", "position").join(tops, "group").select(columns)
        known = own if paths is None else own.unionByName(paths.select(columns))
        paths = _children(level.join(known, ["group", "position"]))
    alone = leaves.filter("size = 1").join(tops, "group").select("child", "path", "subroot", "root")
    return alone if paths is None else alone.unionByName(paths.select("child", "path", "subroot", "root"))


def manifest(leaves: DataFrame) -> DataFrame:
    """The leaves, each with subroot, root and path; ``leaves`` has group, key and leaf (a digest), and whatever else is to be kept.

    ``path`` has one entry per level, from the leaf's own up to the root's: the digests before and after the node on the path.
    """
    carried = [c for c in leaves.columns if c != "group"]
    # Named groups come behind the null one, in the order of their names.
    grouped = leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")))
    # Digests are stored first, since a sort by ranges reads its input twice.
    rows = _numbered(stored(grouped, "manifest-leaves")).select("group", "position", "size", F.struct(F.col("leaf").alias("digest"), F.struct(*carried).alias("row")).alias("child"))
    levels = _levels(rows)
    subroots = _subroots(rows, levels).select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("subroot").alias("leaf"))
    tops = _numbered(subroots).select("group", "position", "size", F.struct(F.col("leaf").alias("digest"), F.col("key").alias("row")).alias("child"))
    top_levels = _levels(tops)
    root = _subroots(tops, top_levels).select("group", "subroot", F.col("subroot").alias("root"), F.array().cast(_PATH).alias("path"))
    named = _with_paths(tops, top_levels, root).select(F.col("child.row").alias("group"), F.col("child.digest").alias("subroot"), "path", "root")
    return _with_paths(rows, levels, stored(named, "manifest-groups")).select("child.row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path, level by level."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def document_leaves(documents: DataFrame, **received: Column) -> DataFrame:
    """Leaves of documents by language and id; ``received`` names further texts whose rows' digests are to be kept beside them."""
    row = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    return documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), row(F.col("text")).alias("leaf"), *(row(text).alias(name) for name, text in received.items()))


def verified_documents(documents: DataFrame, received: Column) -> DataFrame:
    """Check texts as received against the manifest of the documents as sent.

    doc_id, leaf, subroot, root and proof_sha256 describe the documents; ``folded_root`` is what the received text leads to.
    """
    found = manifest(document_leaves(documents, received_leaf=received))
    checked = found.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
    return checked.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
