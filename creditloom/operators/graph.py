"""Connected components of nodes linked by shared hubs, such as accounts with a common holder.

The input is a bipartite edge list of distinct ``node, hub`` rows. A hub's nodes are never expanded
into all pairs, so a hub with a million nodes costs a million rows. Each iteration is checkpointed
to shared storage, which truncates the lineage and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize, iterate_until_converged


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting that root node."""
    min_nodes = links.groupBy("hub").agg(F.min("node").alias("low"))
    return components_of_pairs(
        adaptive_skew_join(links, min_nodes, "hub").select("node", "low")
    )


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` for a two-column, node-to-node edge list.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each iteration roughly halves the length
    of every chain.
    """
    valid_pairs = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    high = F.greatest("one", "other").alias("high")
    low = F.least("one", "other").alias("low")
    edges = materialize(valid_pairs.select(high, low))
    stars = iterate_until_converged(
        edges, lambda edges: _small_star(_large_star(edges)), "moved"
    )
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` from :func:`connected_components`, defaulting to itself."""
    joined_df = adaptive_skew_join(df, components, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return adaptive_skew_join(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    is_relinked = F.col("low") != F.col("lowest")
    high = F.when(is_relinked, F.col("low")).otherwise(F.col("high"))
    return (
        adaptive_skew_join(edges, _lowest_neighbours(edges), "high")
        .groupBy(high.alias("high"), F.col("lowest").alias("low"))
        .agg(F.max(is_relinked | F.col("moved")).alias("moved"))
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
