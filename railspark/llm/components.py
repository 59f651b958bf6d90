"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import cut_lineage


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``keep_larger`` this is done for each node's larger neighbours, otherwise
    for the node itself and its smaller neighbours.
    """
    if keep_larger:
        sides = links.union(links.select("b", "a"))
        smallest = sides.groupBy("a").agg(F.min("b").alias("m")) \
                        .select("a", F.least("a", "m").alias("m"))
        out = sides.filter("b > a").join(smallest, "a").select(F.col("b"), F.col("m"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("m"))
        out = down.join(smallest, "a").select("b", "m").union(smallest)
    return out.toDF("a", "b").filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links``.

    ``links`` has two columns of one orderable type; direction, repeats and links
    of a node to itself do not matter.  The result has the columns ``node`` and
    ``component``, the smallest node that can be reached.  Rows with a null are
    ignored.

    Links are replaced by links to ever smaller nodes (alternating large and small
    stars) until every node points at its component's smallest one.  The number of
    steps grows with the logarithm of the graph, each step is a few aggregations
    and joins, and no step holds a component in one task.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .filter("a <> b").distinct())
    state = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
