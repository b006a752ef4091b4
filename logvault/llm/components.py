"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.session import new_workspace


class Written:
    """Intermediate tables of one run, written to the shared folder and read back.

    Written tables cut lineage: a lost executor costs only the stage it was in. They use
    zstd because the snappy codec holds buffers outside the heap until a full collection,
    which adds up where tasks are many and small.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.count = spark, new_workspace(spark, job), 0

    def __call__(self, df: DataFrame, name: str = "step") -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}_{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame, written: Written) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has bigint columns ``a`` and ``b``. Alternates two steps until nothing
    changes: each node sends its larger neighbours to its smallest one, then each node
    and its smaller neighbours go to the smallest. Both shuffle links by one end with
    partial minima, and the number of links never grows. Stops after a number of steps
    that is logarithmic in the longest chain.
    """
    both = lambda t: t.select("a", "b").union(t.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        near = both(links).groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both(links).where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = written(large, "large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        small = written(small, "small")
        links = small
        # Finished once every node has one link, and no link's end has a link of its own.
        ends = links.select(F.col("b").alias("a"), F.lit(True).alias("is_end")).distinct()
        if links.groupBy("a").count().join(ends, "a", "left").where("count > 1 or is_end").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b"), F.col("b"))).distinct()
