"""Tiling for pairwise group comparisons, so that no task has to hold a whole group in memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import adaptive_skew_join


def build_tiles(
    members: DataFrame,
    group_key: Column,
    id_col: str,
    pairs: DataFrame,
    *payload_cols: str,
) -> DataFrame:
    """Expand distinct group pairs (``one``, ``other``) into one row per pair of blocks.

    ``group_key`` is a struct that includes the group's number of ``blocks``. Members are
    hash-partitioned into those blocks by ``id_col``. Returns the members' id and ``payload_cols``
    as the sorted arrays ``one`` and ``other``, with ``same`` set when a block is paired with itself.
    """
    blocks = members.groupBy(
        group_key.alias("group"), F.pmod(F.hash(id_col), group_key["blocks"])
    ).agg(F.sort_array(F.collect_list(F.struct(id_col, *payload_cols))))
    for side in ("one", "other"):
        block_ids = F.sequence(F.lit(0), F.col(f"{side}.blocks") - 1)
        pairs = pairs.withColumn(f"{side}_block", F.explode(block_ids))
    same_group = F.col("one") == F.col("other")
    pairs = pairs.filter(~same_group | (F.col("one_block") <= F.col("other_block")))
    for side in ("one", "other"):
        join_keys = [side, f"{side}_block"]
        # Avoid broadcasting either side: Spark's size estimates ignore the rows added by explode.
        pairs = adaptive_skew_join(
            pairs.hint("merge"), blocks.toDF(*join_keys, f"{side}_members"), join_keys
        )
    return pairs.select(
        F.col("one_members").alias("one"),
        F.col("other_members").alias("other"),
        (same_group & (F.col("one_block") == F.col("other_block"))).alias("same"),
    )
