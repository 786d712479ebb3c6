"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link: columns ``id``, ``component_id``.

    ``links`` has two id columns. Links are rewired in alternating steps: every node's larger
    neighbours, then its smaller ones, are linked with the smallest node next to it, until
    each component is a star around its smallest id. That takes a number of steps that grows
    with the logarithm of the longest path. All steps are grouped minima and joins on written
    tables, so no component has to fit into a task. Ids that are null link nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = materialize(links.where("u != v").distinct())
    before = None
    while before != (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        before = state
        if not state[0]:
            break
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outward = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(inward.union(nearest).distinct())
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
