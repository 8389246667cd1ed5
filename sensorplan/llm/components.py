"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one type; direction, order and repeats
    do not matter.  Returns ``node`` and ``component``.  Each round hands the
    smaller label across every link, to the node and to the label it carries, and
    then follows each label once, so the number of rounds grows with the logarithm
    of the longest chain.  The labels of each round are written to the shared folder.
    No links give an empty table.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = stored(nodes.select("node", F.col("node").alias("component")), "labels")
    while True:
        ends = (
            links.join(labels.toDF("a", "label_a"), "a")
            .join(labels.toDF("b", "label_b"), "b")
            .withColumn("least", F.least("label_a", "label_b"))
        )
        offers = ends.where("label_a != label_b").select(
            F.explode(F.array("a", "b", "label_a", "label_b")).alias("node"), F.col("least").alias("component")
        )
        lowered = labels.union(offers).groupBy("node").agg(F.min("component").alias("component"))
        targets = lowered.toDF("component", "next")
        jumped = stored(
            lowered.join(targets, "component").select("node", F.col("next").alias("component")), "labels"
        )
        changed = jumped.join(labels.toDF("node", "before"), "node").where("component != before")
        if changed.isEmpty():
            return jumped
        labels = jumped
