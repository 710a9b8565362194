"""Comparing the members of candidate buckets, whatever the size of a bucket.

Similarity searches put items that may be alike into shared buckets. Here the
members of each bucket are compared and their links counted, without a row for
every pair. A large bucket is cut into blocks, and each pair of blocks is a task
of its own. Two items that share several buckets are compared in the least of
them only, so each link counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph import connected_components
from tallyline.session import stored

# Members of a block; two blocks are compared at a time.
BLOCK = 256
# Members of small buckets that are handed to Python at a time, on average.
TOGETHER = 2000

# From the payloads of some members to a matrix that says which pairs are alike.
Alike = Callable[[list], np.ndarray]


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements for each pair of ``sets`` (distinct integers)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0)
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    starts = np.flatnonzero(np.diff(elements, prepend=elements[:1] - 1 if len(elements) else []) != 0)
    counts = np.diff(np.append(starts, len(elements)))
    shared = np.repeat(counts > 1, counts)  # elements of one set only add nothing
    owner = owner[shared]
    column = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    return common


def _compare(rows: pd.DataFrame, alike: Alike) -> Iterator[tuple]:
    """(node, root, links) for the members of one pair of blocks that have links."""
    rows = rows.drop_duplicates("node")
    if len(rows) < 2:
        return
    bucket, home, side = rows["bucket"].iloc[0], rows["home"].to_numpy(bool), rows["block"].to_numpy()
    linked = alike(rows["payload"].tolist()) & (home[:, None] | home[None, :])
    np.fill_diagonal(linked, False)
    if rows["first"].iloc[0] != rows["second"].iloc[0]:
        linked &= side[:, None] != side[None, :]
    linked_rows = np.flatnonzero(linked.any(axis=1))
    if not len(linked_rows):
        return
    rows, linked = rows.iloc[linked_rows], linked[np.ix_(linked_rows, linked_rows)]
    # Buckets in which a pair was compared before this one: both are there, one of them at home.
    earlier = common_counts([np.array([b for b in own if b < bucket], np.int64)
                             for own in [*rows["buckets"], *rows["homes"]]])[:len(rows), len(rows):]
    counted = linked & (earlier + earlier.T == 0)
    links = counted @ rows["copies"].to_numpy(np.int64)
    root = np.arange(len(rows))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    nodes = rows["node"].to_numpy()
    yield from zip(nodes, nodes[root], links.tolist())


def count_links(members: DataFrame, payloads: DataFrame, alike: Alike) -> DataFrame:
    """(node, links, component) for every node with a link.

    ``members`` has distinct (bucket long, node, home boolean); two members are
    compared if one of them is at home in the bucket. ``payloads`` has (node,
    copies, payload). ``links`` is the number of copies of all linked nodes and
    ``component`` the least node reachable by links.
    """
    kind = dict(payloads.dtypes)["node"]
    sizes = members.groupBy("bucket").agg(
        F.count_if("home").alias("hosts"), F.count_if(~F.col("home")).alias("guests"),
        F.sum(F.xxhash64("node", "home").cast("decimal(38,0)")).alias("who"))
    # Buckets with the same members are compared once.
    sizes = sizes.where("hosts > 0 and hosts + guests > 1").groupBy("hosts", "guests", "who").agg(
        F.min("bucket").alias("bucket"))
    members = stored(members.join(sizes.drop("who"), "bucket"), "buckets")
    packs = max(1, members.count() // TOGETHER)
    place = F.struct("bucket", "home", "hosts", "guests")
    own = members.groupBy("node").agg(F.collect_list(place).alias("places"))

    # Hosts fill the first blocks and guests the others, which are compared with hosts only.
    small = F.col("hosts") + F.col("guests") <= BLOCK
    host_blocks = F.ceil(F.col("hosts") / BLOCK)
    blocks = F.when(small, 1).otherwise(host_blocks + F.ceil(F.col("guests") / BLOCK))
    dealt = F.xxhash64("node", "bucket")
    block = (F.when(small, 0).when(F.col("home"), F.pmod(dealt, host_blocks))
             .otherwise(host_blocks + F.pmod(dealt, F.greatest(F.lit(1), blocks - host_blocks))))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("home") | small, blocks).otherwise(host_blocks).cast("long") - 1)
    placed = (payloads.join(own, "node")
              .select("node", "copies", "payload", F.col("places.bucket").alias("buckets"),
                      F.filter("places", lambda p: p["home"])["bucket"].alias("homes"), F.inline("places"))
              .select("node", "copies", "payload", "buckets", "homes", "bucket", "home", small.alias("small"),
                      block.cast("long").alias("block"), F.explode(met).alias("other"))
              .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
              .withColumn("pack", F.when(F.col("small"), F.pmod(F.xxhash64("bucket"), F.lit(packs)))
                          .otherwise(F.xxhash64("bucket", "first", "second"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, part in rows.groupby(["bucket", "first", "second"], sort=False) for x in _compare(part, alike)]
        return pd.DataFrame(found, columns=["node", "root", "links"])

    found = stored(placed.drop("small", "other").groupBy("pack").applyInPandas(
        compare, f"node {kind}, root {kind}, links long"), "links")
    components = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node")


def name_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, class_id, n_links, head) for all ``nodes`` (node, id, copies): the
    least id in the node's component, the other items linked to one of its
    copies, and whether it is the one node that stands for its component."""
    placed = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = placed.groupBy("component").agg(
        F.min("id").alias("class_id"), F.min_by("node", F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    return stored(placed.join(heads, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("node") == F.col("first")).alias("head")), "classes")
