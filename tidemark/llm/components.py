"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Attach neighbours to the smallest node that each node sees.

    ``links`` holds (src, dst) with ``src > dst``.  The minimum per node is an aggregate with
    map-side combining, joined back to the links, so a node with very many links is never
    gathered in one place.
    """
    seen = links
    if both_ways:
        seen = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = seen.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    joined = seen.join(lowest, "src")
    if both_ways:
        moved = joined.filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            lowest.select("src", F.col("low").alias("dst"))
        )
    return moved.filter("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type; direction, repeats and self-links do not
    matter, and rows with a null end link nothing.  Returns (node, component) for every node
    that has a link to another node.  The number of passes grows with the logarithm of the
    component size.
    """
    a, b = links.columns[:2]
    current = cut_lineage(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
        .distinct()
    )
    state = None
    while True:
        current = cut_lineage(_star(_star(current, both_ways=True), both_ways=False))
        now = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        state = now
