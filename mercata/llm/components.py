"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.sources.sinks import write_table


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has the columns ``a`` and ``b``.  Every step takes the smallest
    label among the neighbours and then the label of that label, so the number
    of steps grows with the logarithm of the longest path.  Each step's labels
    are a written table, which a lost executor cannot take along.  Labels are joined by
    merging, because broadcasts of every step's labels would pile up in the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(both.where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    labels = write_table(labels, "components")
    while True:
        seen = both.join(labels.withColumnRenamed("id", "b").hint("merge"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near")
        )
        hooked = labels.join(seen.hint("merge"), "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        moved = write_table(
            hooked.join(jump.hint("merge"), "via", "left").select("id", F.coalesce(F.least("via", "far"), "via").alias("component"), "old"),
            "components",
        )
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
