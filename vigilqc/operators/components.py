"""Connected components in a logarithmic number of rounds, and patients linked by cases.

Each round makes two passes over the edges. The first links every node's larger
neighbours to the smallest node around it, the second links its smaller neighbours and
itself. Chains halve and edges never multiply; the edges end as stars around the smallest
node of each component. Minimums are combined before the shuffle and adaptive execution
splits the join partitions of a node with very many edges. Rounds are checkpointed, so
lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilqc.session import ensure_checkpoint_dir


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another; component is its smallest node.

    ``edges`` has two columns of long ids. Edges with a null end link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    last = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == last or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        last, edges = seen, _smaller_to_least(_larger_to_least(edges)).checkpoint()


def patient_components(qc: DataFrame) -> DataFrame:
    """(patient_id, component_id, component_size); component_id is the smallest patient id.

    A case links its patients to the smallest of them, so a case with many patients gives
    one edge each.
    """
    cases = (qc.where(F.col("case_id").isNotNull() & F.col("patient_id").isNotNull())
             .select("case_id", "patient_id").distinct())
    least = cases.groupBy("case_id").agg(F.min("patient_id").alias("least"))
    found = connected_components(cases.join(least, "case_id").select("patient_id", "least"))
    patients = qc.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    labels = patients.join(found, patients["patient_id"] == found["node"], "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("patient_id", "component_id", "component_size")
