"""Roll up conversations that start alike into the nodes of a prefix trie.

A node stands for a sequence of first turns.  Its key combines 128-bit hashes of each turn
with its place, so a running fold gives the key of every node on a conversation's path.

Totals over subtrees go by bands of ``BAND`` depths.  A node passes its value only to its
ancestors in the same band.  The node on top of each band collects its band's sum; these
nodes form a trie again, which is ``BAND`` times lower and is added up in the same way.
Their completed totals then go to the band above each.  So the rounds grow with the
logarithm of the depth, and no node is repeated more than ``BAND`` times in a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored
from keyfold.operators.scan import running

BAND = 8


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of every conversation's path from the root down.

    ``key`` is the node at ``depth``, ``up`` the one above it (null for the root) and
    ``size`` the length of its last text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The texts stay behind here: later steps move hashes and lengths.
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.length(text).cast("long").alias("size"),
        F.lit(1).alias("one"), *(F.xxhash64(F.lit(k), role, text).alias(f"h{k}") for k in (0, 1)))
    placed = running(said, ["conv_id"], ["turn", "h0", "h1"], {"depth": ("sum", "one")}, inclusive=True, drop_copies=False)
    placed = placed.select("conv_id", "depth", "size", *(F.xxhash64("depth", "h0", "h1", F.lit(k)).alias(f"h{k}") for k in (0, 1)))
    found = running(placed, ["conv_id"], ["depth"], {"u0": ("xor", "h0"), "u1": ("xor", "h1")}, inclusive=False,
                    drop_copies=False)
    up = [F.coalesce(f"u{k}", F.lit(0).cast("long")) for k in (0, 1)]
    key = [u.bitwiseXOR(F.col(f"h{k}")) for k, u in enumerate(up)]
    named = [F.struct(a.alias("a"), b.alias("b")) for a, b in (key, up)]
    zero = F.lit(0).cast("long")
    root = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("size"), F.struct(zero.alias("a"), zero.alias("b")).alias("key"),
        F.lit(None).cast("struct<a: bigint, b: bigint>").alias("up"))
    return root.unionByName(found.select("conv_id", "depth", "size", named[0].alias("key"), named[1].alias("up")))


def band_links(path: DataFrame, step: int) -> DataFrame:
    """Ancestors within their band of the nodes at every ``step``-th depth.

    ``above`` has them from the top of the band down.  The top of each band comes twice:
    with none, and with ``below`` true and all its ancestors in the band above.
    """
    place = F.col("depth") / step
    own = F.floor(place / BAND)
    bands = F.when((place % BAND == 0) & (place > 0), F.array(own, own - 1)).otherwise(F.array(own))
    rows = path.where(F.col("depth") % step == 0).select("conv_id", "depth", "key", F.explode(bands).alias("band"))
    # A conversation has at most BAND + 1 nodes in each group.
    groups = rows.groupBy("conv_id", "band").agg(F.array_sort(F.collect_list(F.struct("depth", "key"))).alias("nodes"))
    spread = groups.select("band", "nodes.key", F.posexplode("nodes").alias("i", "node"))
    return spread.select(
        F.col("node.key").alias("key"), F.slice("key", 1, F.col("i")).alias("above"),
        (F.col("node.depth") == (F.col("band") + 1) * BAND * step).alias("below")).dropDuplicates(["key", "below"])


def subtree_sums(values: DataFrame, path: DataFrame, depth: int, step: int = 1) -> DataFrame:
    """``key`` and, for each other column of ``values``, its sum over the node's subtree.

    ``values`` has the nodes at every ``step``-th depth, down to ``depth``.
    """
    names = [c for c in values.columns if c != "key"]
    sums = [F.sum(c).alias(c) for c in names]
    links = stored(band_links(path, step), "band-links")
    own = values.join(links.where("NOT below"), "key")
    passed = own.select(F.explode(F.concat("above", F.array("key"))).alias("key"), *names)
    if depth >= BAND * step:
        top = F.when(F.size("above") > 0, F.col("above")[0]).otherwise(F.col("key"))
        tops = own.select(top.alias("key"), *names).groupBy("key").agg(*sums)
        whole = subtree_sums(tops, path, depth, BAND * step)
        passed = passed.unionByName(whole.join(links.where("below"), "key").select(F.explode("above").alias("key"), *names))
    return stored(passed.groupBy("key").agg(*sums), "subtree-sums")


def id_digests(ids: DataFrame) -> DataFrame:
    """``key`` and ``sha256`` of its ``conv_id`` values in ascending order, joined by commas.

    A digest can only be made in order, so one task reads all ids of a key; it
    holds none of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
            starts = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
            numbers = batch.column("conv_id").to_pylist()
            done = []
            for i, j in zip(starts, [*starts[1:], len(a)]):
                text = ",".join(map(str, numbers[i:j])).encode()
                if (a[i], b[i]) == last:
                    digest.update(b"," + text)
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (a[i], b[i]), hashlib.sha256(text)
            if done:
                yield rows(done)
        if last:
            yield rows([(*last, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        a, b, sha = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha)], ["a", "b", "sha256"])

    found = (ids.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
             .where("a IS NOT NULL").mapInArrow(run, "a long, b long, sha256 string"))
    return found.select(F.struct("a", "b").alias("key"), "sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``,
    null first, and equal numbers by a hash of the turn.  Null roles and texts count as empty ones,
    repeated rows as repeated turns.  ``conversations`` has every ``conv_id``, those
    without turns included; rows without one are left out.  Other columns are ignored.

    A node is named by ``conv_id``, the smallest of the ``n_convs`` conversations that start
    with it, and its ``depth`` in turns; ``parent_conv_id`` is null for the root.  ``n_children``
    counts the nodes one turn longer and ``n_leaves`` the childless ones in its subtree.
    ``saved_chars`` tells how many characters of the subtree need not be read again when shared
    turns are read once.  ``ends_sha256`` is a digest of the conversations that end
    with the node.  Without conversations there is no node.
    """
    path = stored(paths(turns, conversations), "trie-paths")
    nodes = path.groupBy("key").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("size").alias("size"), F.first("up").alias("up"))
    children = nodes.where("up IS NOT NULL").groupBy("up").agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children.withColumnRenamed("up", "key"), "key", "left").fillna(0, ["n_children"]), "trie-nodes")
    values = nodes.select("key", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved_chars"))
    deepest = nodes.agg(F.max("depth")).first()[0]
    totals = subtree_sums(values, path, deepest or 0)
    ends = id_digests(path.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")))
    parents = nodes.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    found = reduce(lambda a, b: a.join(b, "key", "left"), (totals, ends), nodes).join(parents, "up", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
