"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.llm.storage import stored


def _towards_lowest(edges: DataFrame, name: str) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).drop("of")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    `links` has long columns a and b; direction, repeats and self-links do not
    matter. Returns node and component; nodes without links are left out.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours. Rows never
    exceed the number of links, and no node's neighbours meet in one place but
    for a minimum, which is taken in part before the shuffle.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_lowest(both, "large").filter("b > a").select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")
        )
        small = _towards_lowest(large, "small")
        edges = stored(
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
