"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from pairsift.plans.staging import stage_and_clean_shuffle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    `edges_df` has the columns ``high`` and ``low``, with ``high > low``. The number of iterations
    is logarithmic in component size. Neighbourhoods are only ever aggregated or joined, so Spark
    handles high-degree nodes with partial aggregation and skew join splitting.
    """
    edges = stage_and_clean_shuffle(edges_df.select("high", "low").distinct())
    while edges.n_rows and not _is_star_forest(edges.rows):
        prev_edges = edges
        edges = stage_and_clean_shuffle(_small_star(_large_star(edges.rows)))
        prev_edges.free()
    return edges.rows.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_enable_skew_join(_min_neighbours(edges, "low")), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_enable_skew_join(_min_neighbours(edges, "high")), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Hide the output partitioning, as Spark only splits a skewed join if it shuffles both sides."""
    return aggregated.coalesce(2**31 - 1)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_inner = bool_or("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
