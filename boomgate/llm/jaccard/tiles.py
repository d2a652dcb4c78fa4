"""Global shingle ordering and tile partitioning for the Jaccard similarity join.

Prefix filtering relies on similar sets sharing one of their rarest shingles (their prefix). Enumerating candidate
pairs per prefix shingle is quadratic in group size, so sets with a common prefix shingle are instead packed into
bounded-size blocks. Each set probes the other blocks that match its prefix. A tile pairs one block (the hosts)
with one batch of probing sets (a lane). Every candidate pair belongs to exactly one tile.

A cluster of m distinct near-duplicates has about m * m edges, and counting them takes (m / block)**2 tiles. When
only connected components are needed, a first pass probes just the first block of each anchor group, which connects
nearly all of its sets. A second pass compares the few sets returned by ``find_unresolved_sets``, and never compares
two blocks of the same large component.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.operators.skew import (
    HOT_ONE_IN,
    MIN_HOT_ROWS,
    find_hot_keys,
    prefilter_by_keys,
    salted_join,
    with_group_aggregates,
)
from boomgate.storage.scratch import Scratch

# A rank packs log2 of the shingle's frequency into the high bits, followed by this many bits of its hash.
HASH_BITS = 57
# A set's weight is its shared shingle count. The minimum bounds the number of sets per block as well as shingles.
MIN_WEIGHT = 1024
TILE = ["anchor", "piece", "lane"]


def rank_shingles(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace ``shingles`` with the ``ranks`` of shared shingles, rarest first, and drop sets that share too few."""
    postings = sets_df.select("node", F.explode("shingles").alias("shingle"))
    hot_keys = find_hot_keys(postings, ["shingle"], HOT_ONE_IN, MIN_HOT_ROWS).select(
        "shingle", "count"
    )
    salted_window = Window.partitionBy(
        "shingle", F.when(F.col("count").isNotNull(), F.col("node"))
    )
    rank_expr = f"shiftleft(ceil(log2(frequency)), {HASH_BITS}) | shiftrightunsigned(shingle, {64 - HASH_BITS})"
    return (
        postings.join(F.broadcast(hot_keys), "shingle", "left")
        .withColumn("frequency", F.coalesce("count", F.count("*").over(salted_window)))
        .filter("frequency > 1")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.expr(rank_expr))).alias("ranks"))
        .join(sets_df.drop("shingles"), "node")
        .filter(
            f"size(ranks) * {threshold.denominator}L >= n_shingles * {threshold.numerator}"
        )
    )


def _with_prefix(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    min_overlap = f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    return ranked.selectExpr(
        "* EXCEPT (ranks)",
        "bigint(size(ranks)) AS n_shared",
        f"slice(ranks, 1, int(size(ranks) - {min_overlap} + 1)) AS prefix",
    )


def _prefix_postings(prefixed: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each prefix into one row per ``rank``.

    ``room`` is the maximum size of a matching set, assuming this rank is the first one the two sets share.
    """
    max_match_size = f"(n_shared - place) * {threshold.numerator + threshold.denominator} div {threshold.numerator} - n_shingles"
    postings = prefixed.select("*", F.posexplode("prefix").alias("place", "rank"))
    return postings.withColumn("room", F.expr(max_match_size)).drop("prefix")


def _assign_home_blocks(
    ranked: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Compute each set's prefix and assign the set to a block by its anchor.

    The anchor is the lowest rank in the prefix's highest frequency bucket, so near-duplicates usually share it.
    Members of a known large component get a negative anchor unique to that component.
    """
    prefixed = _with_prefix(ranked, threshold).withColumn(
        "weight", F.greatest("n_shared", F.lit(MIN_WEIGHT))
    )
    max_bucket = F.shiftright(F.element_at("prefix", -1), HASH_BITS)
    anchor = F.array_min(
        F.filter("prefix", lambda rank: F.shiftright(rank, HASH_BITS) == max_bucket)
    )
    if "large_group" in ranked.columns:
        anchor = F.coalesce(-F.col("large_group") - 1, anchor)
    anchor_groups = with_group_aggregates(
        prefixed.withColumn("anchor", anchor),
        ["anchor"],
        {"crowd": F.sum("weight")},
        spread_by="node",
    )
    # Sets probe blocks that sort after their own, so negate the piece to make a group's first block host all the others.
    block_expr = f"struct(crowd, anchor, -pmod(xxhash64(node), ceil(crowd / {capacity})) AS piece)"
    return anchor_groups.withColumn("block", F.expr(block_expr)).drop("crowd", "anchor")


def _assign_probe_blocks(
    home_blocks: DataFrame, threshold: Fraction, capacity: int, first_blocks_only: bool
) -> DataFrame:
    """Assign groups of probing sets to a host block and lane. The smaller anchor group probes the larger one."""
    index = (
        _prefix_postings(home_blocks, threshold)
        .groupBy("block", "rank")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            F.max("weight").alias("weight"),
            F.min("n_shingles").alias("smallest"),
            F.max("room").alias("room"),
        )
    )
    join_condition = """guest.rank = host.rank AND guest.block < host.block
                  AND guest.smallest <= host.room AND host.smallest <= guest.room
                  AND (host.block.anchor >= 0 OR guest.block.anchor <> host.block.anchor)"""
    hosts = index.filter("block.piece = 0") if first_blocks_only else index
    probe_groups = (
        index.alias("guest")
        .join(hosts.alias("host"), F.expr(join_condition))
        .groupBy(
            F.col("host.block").alias("block"), F.col("guest.block").alias("origin")
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set("guest.nodes"))).alias("nodes"),
            F.max("guest.weight").alias("weight"),
        )
    )
    group_weight = F.size("nodes") * F.col("weight")
    preceding_weight = (
        F.sum(group_weight).over(Window.partitionBy("block").orderBy("origin"))
        - group_weight
    )
    return probe_groups.select(
        "block", F.floor(preceding_weight / capacity).alias("lane"), "nodes"
    )


def seats(
    ranked: DataFrame,
    threshold: Fraction,
    block_sets: int,
    scratch: Scratch,
    *,
    first_blocks_only: bool = False,
) -> DataFrame:
    """Return each ``node``'s tile assignments with an ``is_host`` flag. Host-host pairs are compared in lane 0."""
    capacity = block_sets * MIN_WEIGHT
    home_blocks = scratch.materialize(_assign_home_blocks(ranked, threshold, capacity))
    probe_blocks = scratch.materialize(
        _assign_probe_blocks(home_blocks, threshold, capacity, first_blocks_only)
    )
    lanes = probe_blocks.groupBy("block").agg(F.max("lane").alias("last_lane"))
    hosts = home_blocks.join(lanes, "block", "left").selectExpr(
        "block",
        "explode(sequence(0L, coalesce(last_lane, 0L))) AS lane",
        "node",
        "true AS is_host",
    )
    probes = probe_blocks.selectExpr(
        "block", "lane", "explode(nodes) AS node", "false AS is_host"
    )
    return hosts.union(probes).select(
        "block.anchor", "block.piece", "lane", "node", "is_host"
    )


def find_unresolved_sets(
    ranked: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    block_sets: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ranked sets that could still match a set in another component, with their ``large_group``, if any.

    The check uses only prefixes, so full sets are fetched only for the few remaining candidates.
    """
    flagged_components = with_group_aggregates(
        components,
        ["component"],
        {"is_large": F.count("*") > block_sets},
        spread_by="node",
    )
    prefixed = scratch.materialize(
        _with_prefix(ranked, threshold).join(flagged_components, "node", "left")
    )
    labelled = prefixed.withColumns(
        {
            "large_group": F.when(F.col("is_large"), F.col("component")),
            "component": F.coalesce("component", "node"),
        }
    )
    postings = _prefix_postings(labelled, threshold)
    rank_stats = postings.groupBy("rank").agg(
        F.expr("min(component) < max(component)").alias("is_contested"),
        F.expr("IF(min(large_group) = max(large_group), min(large_group), NULL)").alias(
            "only_large_group"
        ),
        F.min("n_shingles").alias("smallest"),
        F.max("room").alias("most_room"),
        F.expr("min(IF(large_group IS NULL, n_shingles, NULL))").alias(
            "smallest_outside"
        ),
        F.expr("max(IF(large_group IS NULL, room, NULL))").alias("most_room_outside"),
    )
    has_candidate = """IF(large_group = only_large_group, smallest_outside <= room AND n_shingles <= most_room_outside,
                      smallest <= room AND n_shingles <= most_room)"""
    rank_stats = scratch.materialize(rank_stats.filter("is_contested"))
    postings = prefilter_by_keys(postings, rank_stats.select("rank"))
    candidates = salted_join(postings, rank_stats, ["rank"], "inner", spread_by="node")
    unresolved = scratch.materialize(
        candidates.filter(has_candidate).select("node", "large_group").distinct()
    )
    return prefilter_by_keys(ranked, unresolved.select("node")).join(unresolved, "node")
