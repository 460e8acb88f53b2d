"""Following chains of links (order to backorder, customer to bill-to customer).

Each node has at most one outgoing link, so every walk either stops or runs into a loop.
Walks are resolved by pointer jumping: every round joins each unresolved node's pointer
with the pointer of the node it points to, doubling the distance covered, so chains of
length L need about log2(L) distributed join rounds instead of L.  Each round's state is
checkpointed to keep the plan small.  Nodes still unresolved after covering more steps
than there are nodes lie on or lead into a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END, ABSENT, LOOP = "end", "absent", "loop"


def _checkpoint(df: DataFrame) -> DataFrame:
    from starmart.sources.sinks import materialize
    return materialize(df, "chain_state")


def resolve_chains(links: DataFrame, node: str, target: str, stop_on_self: bool = True) -> DataFrame:
    """Where each node's walk ends: ``(node, end_node, steps, outcome)``.

    ``links`` holds one row per node with its link ``target`` (null: no link).  A walk
    moves along links until a node without one (outcome ``end``), a target that is not a
    node (it moves there and stops, outcome ``absent``), or forever (outcome ``loop``,
    with null end and steps).  With ``stop_on_self`` a link to the node itself is no link.
    """
    nodes = links.select(F.col(node).alias("n"), F.col(target).alias("t"))
    if stop_on_self:
        nodes = nodes.withColumn("t", F.when(F.col("t") != F.col("n"), F.col("t")))
    known = nodes.select(F.col("n").alias("_k"))
    state = nodes.join(known, nodes["t"] == known["_k"], "left").select(
        "n",
        F.coalesce(F.col("t"), F.col("n")).alias("p"),
        F.when(F.col("t").isNull(), 0).otherwise(1).cast("bigint").alias("d"),
        F.when(F.col("t").isNull(), F.lit(END)).when(F.col("_k").isNull(), F.lit(ABSENT)).alias("o"))
    state = _checkpoint(state)
    total = state.count()
    covered = 1
    while covered <= total and state.where(F.col("o").isNull()).limit(1).count() > 0:
        hop = state.select(F.col("n").alias("_n2"), F.col("p").alias("_p2"), F.col("d").alias("_d2"),
                           F.col("o").alias("_o2"))
        open_ = state.where(F.col("o").isNull()).join(hop, F.col("p") == F.col("_n2")).select(
            "n", F.col("_p2").alias("p"), (F.col("d") + F.col("_d2")).alias("d"), F.col("_o2").alias("o"))
        state = _checkpoint(state.where(F.col("o").isNotNull()).unionByName(open_))
        covered *= 2
    return state.select(F.col("n").alias(node), F.when(F.col("o").isNotNull(), F.col("p")).alias("end_node"),
                        F.when(F.col("o").isNotNull(), F.col("d")).alias("steps"),
                        F.coalesce(F.col("o"), F.lit(LOOP)).alias("outcome"))


def walk_until_revisit(links: DataFrame, node: str, target: str, starts: DataFrame) -> DataFrame:
    """Step-by-step walks from ``starts`` that stop before revisiting a node.

    Used only for walks that run into a loop; each keeps the nodes it visited, which is
    at most the loop plus the path leading to it.  Returns ``(start, end_node, steps)``.
    """
    edges = links.select(F.col(node).alias("_from"), F.col(target).alias("_to"))
    front = starts.select(F.col(node).alias("start"), F.col(node).alias("cur"), F.lit(0).cast("bigint").alias("steps"),
                          F.array(F.col(node)).alias("seen"))
    done = None
    while front.limit(1).count() > 0:
        moved = front.join(edges, front["cur"] == edges["_from"], "left")
        stop = F.col("_to").isNull() | F.array_contains(F.col("seen"), F.col("_to"))
        finished = moved.where(stop).select("start", F.col("cur").alias("end_node"), "steps")
        cont = moved.where(~stop).select("start", F.col("_to").alias("cur"), (F.col("steps") + 1).alias("steps"),
                                         F.array_append(F.col("seen"), F.col("_to")).alias("seen"))
        done = finished if done is None else done.unionByName(finished)
        done = _checkpoint(done)
        front = _checkpoint(cont)
    if done is None:
        return starts.sparkSession.createDataFrame([], "start bigint, end_node bigint, steps bigint")
    return done
