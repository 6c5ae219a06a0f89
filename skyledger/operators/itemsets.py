"""Association rules with one or two antecedent items, using Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no limit on itemset size, so two large baskets that share fifty items would
make it enumerate 2**50 sets. Here each size is counted in one pass, and only frequent itemsets are
extended. Identical baskets are processed once, and candidate counts are aggregated map-side.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from skyledger.workspace import ScratchSpace, materialize


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each `itemset` with each item of its sorted `rest`, leaving later items in `rest`."""
    exploded = prefixes.select("*", posexplode("rest").alias("position", "item"))
    return exploded.select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "baskets",
    )


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: Fraction,
    min_count: int,
    max_size: int,
) -> tuple[DataFrame, int]:
    """Return each frequent `itemset` with its `baskets` count, and the number of non-empty baskets.

    Itemsets are sorted arrays. Items must have low cardinality (countries, for example), because
    each basket is collected into a single array.
    """
    baskets = df.groupBy(basket_col).agg(
        sort_array(collect_set(item_col)).alias("rest")
    )
    weighted = (
        baskets.filter(size("rest") > 0)
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )
    with ScratchSpace(df.sparkSession) as scratch:
        weighted, basket_count = scratch.store_and_measure(weighted, F.sum("baskets"))
        min_baskets = max(min_count, math.ceil((basket_count or 0) * min_support))
        prefixes = weighted.withColumn("itemset", F.slice("rest", 1, 0))
        itemsets = None
        for _ in range(max_size):
            candidates = _extend_itemsets(prefixes)
            counts = candidates.groupBy("itemset").agg(
                F.sum("baskets").alias("baskets")
            )
            frequent = materialize(counts.filter(col("baskets") >= min_baskets))
            itemsets = frequent if itemsets is None else itemsets.union(frequent)
            prefixes = candidates.join(
                frequent.select("itemset"), "itemset", "left_semi"
            )
    return itemsets, basket_count or 0


def association_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: Fraction,
    min_confidence: float,
    min_count: int = 2,
    max_antecedent: int = 2,
) -> DataFrame:
    """Return `antecedent` => `consequent` rules with their `baskets`, `confidence` and `lift`."""
    max_size = max_antecedent + 1
    itemsets, basket_count = frequent_itemsets(
        df, basket_col, item_col, min_support, min_count, max_size
    )
    rules = (
        itemsets.filter(size("itemset") > 1)
        .withColumn("consequent", explode("itemset"))
        .withColumn("antecedent", array_remove("itemset", col("consequent")))
    )
    item_counts = itemsets.filter(size("itemset") == 1).select(
        col("itemset")[0], "baskets"
    )
    confidence = col("baskets") / col("with_antecedent")
    return (
        rules.join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence * basket_count / col("with_consequent")).alias("lift"),
        )
    )
