"""Merkle manifest of a document table: one hash that vouches for every row.

Each row is a leaf.  The leaves of a source, in order of ``doc_id``, form a
tree in which up to ``FANOUT`` consecutive nodes have one parent, the hash of
their hashes; the roots of the sources form one more such tree.  A parent's
children are spread into slot columns: all of them together give its hash, and
all but a node's own slot are the siblings that prove the node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.numbering import numbered
from flowlens.llm.storage import written

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Levels of all trees at once, leaves first.

    ``leaves`` holds ``tree``, ``node`` (place from 0) and ``hash``, and keeps
    its other columns.  Levels add ``width``, the nodes that the tree has there, and above the leaves the
    slot columns.  A tree ends at the level where it has one node.
    """
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    levels = [written(leaves.join(sizes, "tree"), "level")]
    widest = levels[0].agg(F.max("width")).first()[0] or 0
    while widest > 1:
        parent = F.floor(F.col("node") / FANOUT)
        slots = [F.max(F.when(F.col("node") % FANOUT == i, F.col("hash"))).alias(slot) for i, slot in enumerate(SLOTS)]
        parents = (
            levels[-1].where("width > 1")
            .groupBy("tree", parent.alias("node"), F.ceil(F.col("width") / FANOUT).alias("width"))
            .agg(*slots)
            .withColumn("hash", F.sha2(F.concat_ws("", *SLOTS), 256))
        )
        levels.append(written(parents, "level"))
        widest = -(-widest // FANOUT)
    return levels


def paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``path``: per level the hashes left and right of the node that leads to the root.

    ``roots`` holds, for every ``tree``, the ``path`` that goes on above its
    root, and ``top``, the hash where that path ends.
    """
    slot = F.col("node") % FANOUT
    beside = F.struct(
        F.concat_ws("", *(F.when(slot > i, F.col(f"parent.{name}")) for i, name in enumerate(SLOTS))).alias("left"),
        F.concat_ws("", *(F.when(slot < i, F.col(f"parent.{name}")) for i, name in enumerate(SLOTS))).alias("right"),
    )
    above = None
    for level in reversed(levels):
        found = level.where("width = 1").join(roots, "tree")
        if above is not None:
            parents = above.select("tree", F.col("node").alias("parent_node"), F.struct(*SLOTS, "path", "top").alias("parent"))
            children = level.where("width > 1").withColumn("parent_node", F.floor(F.col("node") / FANOUT))
            children = children.join(parents, ["tree", "parent_node"]).select(
                *level.columns, F.concat(F.array(beside), "parent.path").alias("path"), F.col("parent.top").alias("top")
            )
            found = found.select(*children.columns).union(children)
        above = found
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), received: dict[str, Column] | None = None
) -> DataFrame:
    """Hashes of every row of ``docs`` and its path to the root of the whole table.

    Returns ``doc_id, leaf, subroot, root, path, received_leaf``.  ``leaf``
    covers ``columns``; ``subroot`` is the root of the row's ``source``, null
    being a source of its own and the first.  ``received`` gives values that
    another party holds for some columns; ``received_leaf`` covers these
    instead, and folding it along ``path`` gives ``root`` only if they are the
    same.  Rows that repeat a ``doc_id`` are leaves of their own in order of
    their hashes, rows without one come first.  No rows give no result.
    """
    held = received or {}
    leaves = written(
        docs.select(
            # A mark before each name keeps the null source apart, and first.
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
            "doc_id",
            leaf_hash(*map(F.col, columns)).alias("hash"),
            leaf_hash(*(held.get(name, F.col(name)) for name in columns)).alias("received_leaf"),
        ),
        "leaves",
    )
    rows = numbered(leaves, ["tree", "doc_id", "hash"], "node", ["tree"])
    levels = grow(rows)
    subroots = levels[0].where("width = 1").select("tree", "hash")
    for level in levels[1:]:
        subroots = subroots.union(level.where("width = 1").select("tree", "hash"))
    subroots = written(numbered(subroots.withColumnRenamed("tree", "source_tree"), ["source_tree"], "node"), "subroots")

    upper = grow(subroots.select(F.lit("").alias("tree"), "node", "hash"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = upper[-1].select("tree", no_path.alias("path"), F.col("hash").alias("top"))
    above = paths(upper, root).select("node", "path", F.col("hash").alias("subroot"), F.col("top").alias("root"))
    tops = subroots.join(above, "node").select(
        F.col("source_tree").alias("tree"), "path", F.struct("subroot", "root").alias("top")
    )
    return paths(levels, written(tops, "source-paths")).select(
        "doc_id", F.col("hash").alias("leaf"), "top.subroot", "top.root", "path", "received_leaf"
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, checked against copies of which a fifth have their capitals lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    proved = manifest(docs, received={"text": text})
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
