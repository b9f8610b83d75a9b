"""Exact aggregation over each item's neighbours (items sharing a group) without a full self-join.

An item can belong to several groups, and each neighbour must be counted once regardless of how many
it shares. The inclusion-exclusion principle achieves this using only totals: add each group's
total, subtract the total of each pairwise intersection, and so on. This needs one term per subset
of an item's groups, so it is applied only to the item's few largest groups. Items with the same
shared groups are aggregated as one equivalence class, and pairs are enumerated only for classes
connected solely through a smaller group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import union_by_name
from creditloom.operators.skew import many_to_many_join, adaptive_skew_join
from creditloom.storage.scratch import materialize

MAIN_GROUPS = 4


class OverlapTerms(NamedTuple):
    """Inclusion-exclusion terms for aggregating over an item and its neighbours.

    ``members`` (``item, term``) lists the items included in each term's total. An item's
    result is the sum of ``sign`` times the term total over its rows in ``formula``
    (``item, term, sign``).
    """

    members: DataFrame
    formula: DataFrame


def overlap_terms(items: DataFrame, memberships: DataFrame) -> OverlapTerms:
    """Build the terms from distinct ``item`` ids and their distinct ``item, group`` memberships."""
    shared = materialize(_shared_memberships(memberships))
    classes = materialize(_equivalence_classes(items, shared))
    representatives = classes.filter(F.col("item") == F.col("class")).select("item")
    class_terms = _class_terms(
        representatives,
        adaptive_skew_join(shared.drop("count"), representatives, "item"),
    )
    return OverlapTerms._make(
        many_to_many_join(
            classes, terms.withColumnRenamed("item", "class"), "class"
        ).drop("class")
        for terms in class_terms
    )


def _equivalence_classes(items: DataFrame, shared: DataFrame) -> DataFrame:
    """Set ``class`` to the minimum item with the same shared groups, or the item itself if none."""
    # An item's set of groups can be huge, so compare sets by a 128-bit hash.
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
        for half in ("low", "high")
    )
    fingerprints = shared.groupBy("item").agg(*hashes)
    class_ids = fingerprints.groupBy("low", "high").agg(F.min("item").alias("class"))
    joined = items.join(
        adaptive_skew_join(fingerprints, class_ids, ["low", "high"]), "item", "left"
    )
    return joined.select("item", F.coalesce("class", "item").alias("class"))


def _class_terms(items: DataFrame, memberships: DataFrame) -> OverlapTerms:
    """Build the terms for the representative items of the equivalence classes."""
    shared = materialize(_with_main_groups(_shared_memberships(memberships)))
    main_groups = shared.select("item", "main").distinct()
    subset_terms = _subset_terms(main_groups)

    isolated = items.join(main_groups, "item", "left_anti").withColumn(
        "other", F.col("item")
    )
    explicit_pairs = union_by_name([isolated, _remaining_neighbours(shared)])
    item_terms = explicit_pairs.select(
        "item", _singleton_term("other"), F.lit(1).alias("sign")
    )
    return OverlapTerms(
        members=union_by_name(
            [subset_terms.drop("sign"), items.select("item", _singleton_term("item"))]
        ),
        formula=union_by_name([subset_terms, item_terms]),
    )


def _shared_memberships(memberships: DataFrame) -> DataFrame:
    """Keep memberships of groups with more than one item, adding the group size as ``count``."""
    group_sizes = memberships.groupBy("group").count().filter(F.col("count") > 1)
    return adaptive_skew_join(memberships, group_sizes, "group")


def _with_main_groups(shared: DataFrame) -> DataFrame:
    """Add ``main``, a sorted array of the item's largest groups."""
    size_window = Window.partitionBy("item").orderBy(F.desc("count"), "group")
    main_groups = (
        shared.withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") <= MAIN_GROUPS)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("group")).alias("main"))
    )
    return adaptive_skew_join(shared.drop("count"), main_groups, "item")


def _subset_terms(main_groups: DataFrame) -> DataFrame:
    """Emit a term and sign for each non-empty subset of an item's main groups, using bitmasks."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size("main")).cast("int") - 1)
    selected_groups = (
        F.when(F.bit_get("mask", F.lit(index)) == 1, F.get("main", index))
        for index in range(MAIN_GROUPS)
    )
    return main_groups.withColumn("mask", F.explode(masks)).select(
        "item",
        F.concat_ws("&", *selected_groups).alias("term"),
        F.when(F.bit_count("mask") % 2 == 1, 1).otherwise(-1).alias("sign"),
    )


def _remaining_neighbours(shared: DataFrame) -> DataFrame:
    """Return the ``item, other`` pairs that share a group but have no main group in common."""
    # Items with the same main groups are equivalent here, so deduplicate before the self-join.
    classes = shared.select("group", "main").distinct()
    minor_memberships = classes.filter(~F.array_contains("main", F.col("group")))
    other_classes = classes.withColumnRenamed("main", "other_main")
    disjoint_classes = adaptive_skew_join(
        minor_memberships, other_classes, "group"
    ).filter(~F.arrays_overlap("main", "other_main"))
    left_df = adaptive_skew_join(shared, disjoint_classes, ["group", "main"])
    right_df = shared.withColumnsRenamed({"item": "other", "main": "other_main"})
    pairs = adaptive_skew_join(left_df, right_df, ["group", "other_main"])
    return pairs.select("item", "other").union(pairs.select("other", "item")).distinct()


def _singleton_term(item_col: str) -> Column:
    return F.concat(F.lit("item "), F.col(item_col).cast("string")).alias("term")
