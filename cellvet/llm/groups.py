"""Groups of things that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellvet.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``src, dst``): the smallest node it can reach.

    In each round a node takes the smallest label of its neighbours, then the label of the node that
    its label names, so long chains shrink by half. A round is written to the shared checkpoint folder
    and nothing stays cached. The offers of a node with very many links are reduced before the shuffle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select("src", "dst").union(links.select("dst", "src")).distinct().checkpoint()
    labels = ends.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("label")).checkpoint()
    while True:
        offers = ends.join(labels, ends["dst"] == labels["node"]).groupBy("src").agg(F.min("label").alias("offer"))
        lower = labels.join(offers, labels["node"] == offers["src"]).select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        names = labels.select(F.col("node").alias("named"), F.col("label").alias("next"))
        new = lower.join(names, lower["label"] == names["named"]).select("node", "old", F.least("label", "next").alias("label"))
        new = new.checkpoint()
        if new.where("label < old").isEmpty():
            return new.select("node", F.col("label").alias("component"))
        labels = new.drop("old")
