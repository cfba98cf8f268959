"""Connected components of a graph stored as a table of edges.

Alternating star rounds: every node hands its larger neighbours to its
smallest one, then its smaller neighbours do the same.  Chains shrink by a
constant factor each round, so even long chains need few rounds.  Only
minima per node are aggregated and joined back.  The minima of hubs are sent to
all tasks, so that no task gathers a hub's neighbours, and nothing but two
totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared_files import stored
from thermograph.operators.joins import materialize


# Nodes with so many edges are hubs, or with more than 1/MOST_HUBS of all edges, of which there are MOST_HUBS at most.
HUB_EDGES, MOST_HUBS = 100, 10_000


def _attach_minimum(edges: DataFrame, total: int) -> DataFrame:
    """Rows (node, near, low): low is the smallest node next to ``node``, itself included.

    ``edges`` has at most ``total`` rows.
    """
    lowest = edges.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("low"), F.count("*").alias("n"))
    is_hub = F.col("n") > max(HUB_EDGES, total // MOST_HUBS)
    hubs, same = F.broadcast(lowest.where(is_hub)), F.col("node") == F.col("of")
    few = edges.join(hubs, same, "left_anti").join(lowest.where(~is_hub), same)
    return few.unionByName(edges.join(hubs, same)).select("node", "near", F.least("node", "low").alias("low"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (_attach_minimum(both, 2 * total).where("near > node")
            .select(F.col("near").alias("node"), F.col("low").alias("near")))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    known = _attach_minimum(edges, total)
    return (known.select("node", F.col("low").alias("near"))
            .unionByName(known.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two integer columns, the ends of each edge; direction,
    repeats, loops and rows with a null end do not matter.  Returns
    (node, component), where the component is the smallest node that can be
    reached; a node that is the smallest of its own component has no row.
    """
    one, other = edges.columns
    now = materialize(
        edges.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("near"))
        .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
        .distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select("node", F.col("near").alias("component"))
        seen = state
        starred = materialize(_large_star(now, state[0]).distinct())
        now = stored(_small_star(starred, state[0]).distinct(), "components")
