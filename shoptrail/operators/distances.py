"""Multi-source shortest paths in an undirected graph, using only joins.

Advancing the frontier one edge per Spark job would take a number of jobs linear in chain length.
Chains are therefore contracted first, in a logarithmic number of jobs, and the frontier only moves
between their endpoints. Both loops run until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.operators.relational import lookup_join, union_all
from shoptrail.sources import scratch

# Number of frontier checkpoints to accumulate before merging them into one table.
_FRONTIERS_PER_MERGE = 8
_LABEL_COLUMNS = ("node", "distance", "source")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each source or reachable ``node``.

    Edges are rows of ``node``, ``neighbour`` and a positive ``length``. Ties are broken by the
    smallest source.
    """
    sources = sources.select("node").distinct()
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "end"
    )
    arcs = (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(both_directions, "length")
        .groupBy("node", "end")
        .agg(F.min("length").cast("bigint").alias("length"))
    )
    arcs = _contract_chains(arcs, sources)
    initial_labels = sources.select(
        "node", F.lit(0).cast("bigint").alias("distance"), "node"
    )
    junction_labels = _propagate_labels(
        arcs.filter(~F.col("inside")), initial_labels.toDF(*_LABEL_COLUMNS)
    )
    return junction_labels.union(
        _nearest(_candidate_labels(arcs.filter("inside"), junction_labels))
    )


def _contract_chains(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each arc by pointer doubling until its ``end`` is a junction.

    A node is ``inside`` a chain if it has degree two and is not a source. An arc is keyed by its
    node and its ``first`` hop, and ``onward`` is the next hop after its end.
    """
    checkpointer = scratch.IterationCheckpointer(arcs.sparkSession)
    arcs = checkpointer.save(arcs)
    chain_nodes = (
        arcs.groupBy("node")
        .agg(
            F.min("end").alias("low"),
            F.max("end").alias("high"),
            F.count("*").alias("degree"),
        )
        .filter(F.col("degree") == 2)
        .join(sources, "node", "anti")
    )
    with_degree = lookup_join(arcs, chain_nodes.select("node", "degree"), ["node"])
    next_hop = F.when(F.col("low") == F.col("node"), F.col("high")).otherwise(
        F.col("low")
    )
    arcs = lookup_join(
        with_degree, chain_nodes.drop("degree").toDF("end", "low", "high"), ["end"]
    ).select(
        "node",
        all_not_null("degree").alias("inside"),
        F.col("end").alias("first"),
        "length",
        "end",
        next_hop.alias("onward"),
    )
    pending_count = None
    while True:
        arcs = checkpointer.save(arcs)
        # Each remaining chain resolves at least one arc per pass. Isolated cycles without a source
        # never do, so also stop when the count is unchanged.
        previous_count = pending_count
        pending_count = arcs.filter(all_not_null("onward")).count()
        if pending_count in (0, previous_count):
            return arcs.filter(F.isnull("onward"))
        successors = arcs.filter("inside").select(
            F.col("node").alias("end"),
            F.col("first").alias("onward"),
            F.struct("length", "end", "onward").alias("sequel"),
        )
        extended_arcs = (
            arcs.join(successors, ["end", "onward"])
            .withColumn("length", F.col("length") + F.col("sequel.length"))
            .withColumns({name: F.col("sequel")[name] for name in ("end", "onward")})
        )
        arcs = arcs.filter(F.isnull("onward")).unionByName(extended_arcs.drop("sequel"))


def _propagate_labels(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Propagate labels along the arcs, checkpointing only the improved labels in each pass."""
    spark = arcs.sparkSession
    checkpoints: list[tuple[scratch.IterationCheckpointer, DataFrame]] = []
    while True:
        checkpointer = scratch.IterationCheckpointer(spark)
        frontier = checkpointer.save(frontier)
        checkpoints.append((checkpointer, frontier))
        labels = _nearest(union_all(*(df for _, df in checkpoints)))
        if frontier.isEmpty():
            return labels
        candidates = _nearest(_candidate_labels(arcs, frontier))
        if len(checkpoints) > _FRONTIERS_PER_MERGE:
            checkpointer = scratch.IterationCheckpointer(spark)
            labels = checkpointer.save(labels)
            for old_checkpointer, _ in checkpoints[:-1]:
                old_checkpointer.release()
            checkpoints = [(checkpointer, labels), checkpoints[-1]]
        label = F.struct("distance", "source")
        joined = candidates.join(
            labels.select("node", label.alias("so_far")), "node", "left"
        )
        frontier = joined.filter(F.isnull("so_far") | (label < F.col("so_far"))).select(
            *_LABEL_COLUMNS
        )


def _candidate_labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a candidate label for each arc's node by adding the arc length to its end's label."""
    labelled_arcs = lookup_join(
        arcs, labels.withColumnRenamed("node", "end"), ["end"], "inner"
    )
    return labelled_arcs.withColumn(
        "distance", F.col("distance") + F.col("length")
    ).select(*_LABEL_COLUMNS)


def _nearest(labels: DataFrame) -> DataFrame:
    min_label = F.min(F.struct("distance", "source"))
    return labels.groupBy("node").agg(min_label.alias("best")).select("node", "best.*")
