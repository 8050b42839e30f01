"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import Scratch, stored


def components(links: DataFrame) -> DataFrame:
    """For each id in the links (a, b): ``doc_id`` and the smallest id it is connected with.

    Each round takes the smallest label among the neighbours and then that
    label's own label, so chains shorten by half; rounds end when nothing
    changes. Each round's labels are a stored table. No links, no rows.
    """
    with Scratch(links.sparkSession) as scratch:
        both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
        labels = scratch.keep(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.min("a")).alias("component_id")))
        while True:
            near = both.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("component_id").alias("near"))
            lower = labels.join(near, "doc_id").select("doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("label"))
            # A label is itself an id, whose label may be smaller still.
            next_ = labels.select(F.col("doc_id").alias("label"), F.col("component_id").alias("next"))
            new = scratch.keep(lower.join(next_, "label").select("doc_id", F.least("label", "next").alias("component_id"), (F.least("label", "next") < F.col("old")).alias("moved")))
            labels = new.select("doc_id", "component_id")
            if new.where("moved").isEmpty():
                return stored(labels)
