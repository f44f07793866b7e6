"""Frequent itemset mining with MLlib's parallel FP-growth."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array

from loadwright.session import get_shuffle_partitions


def frequent_itemsets(baskets: DataFrame, items_col: str, min_count: int) -> DataFrame:
    """Return itemsets in at least `min_count` baskets, as sorted `items` and a `baskets` count.

    Each basket is an array of distinct IDs. The input is scanned several times and should be
    materialized.
    """
    # Subtract 0.5 so that rounding in the support fraction cannot raise the threshold.
    fp_growth = FPGrowth(
        itemsCol=items_col,
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
