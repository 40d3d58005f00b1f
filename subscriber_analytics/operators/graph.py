"""The call graph: communities and influence ranks of phone numbers.

Both algorithms iterate DataFrame joins and aggregates. Each iteration is
cached, and every few iterations written to the session's checkpoint folder,
which cuts the lineage (plans stay small, and a lost executor recomputes only
the iterations since the last checkpoint); convergence figures are gathered
by an ``Observation`` on the pass that computes the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.numeric_text import canonical_number
from ..sources.joins import join_groups
from ..sources.warehouse import materialize, new_work_dir, unique_table_name
from .usage import CALL_OUT, SMS_OUT

# Iterations between checkpoints; in between, iterations are cached and a lost
# executor recomputes at most this many from the last checkpoint.
CHECKPOINT_EVERY = 4

# Links of a node from which they are not brought together in one task.
HUB_LINKS = 100_000


class _Iterations:
    """Holds the current iteration's rows: cached each step, checkpointed every few steps."""

    def __init__(self, first: DataFrame):
        self.current = materialize(first)
        self.steps = 0

    def advance(self, nxt: DataFrame) -> DataFrame:
        """Compute ``nxt`` (one job, which also fills its observations) and make it current."""
        self.steps += 1
        previous = self.current
        if self.steps % CHECKPOINT_EVERY == 0:
            self.current = materialize(nxt)
        else:
            nxt.persist()
            nxt.count()
            self.current = nxt
        previous.unpersist()
        return self.current


def call_graph_rows(calls: DataFrame) -> DataFrame:
    """(src, dst) canonical numbers of every outgoing call or SMS with both numbers known."""
    return (
        calls.where(F.col("call_type").isin(CALL_OUT, SMS_OUT))
        .select(canonical_number(F.col("a_subs")).alias("src"), canonical_number(F.col("b_subs")).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def graph_vertices(rows: DataFrame) -> DataFrame:
    """Distinct numbers at either end of a call-graph row."""
    return rows.select(F.col("src").alias("v")).unionByName(rows.select(F.col("dst").alias("v"))).distinct()


def _with_smallest(links: DataFrame, nodes: DataFrame, end: str) -> DataFrame:
    """``links`` with the smallest neighbour ``m`` of their ``end``, from ``nodes`` (``end``, ``m``, number of links ``n``).

    The root of a giant component holds most links. The links of such hubs stay
    where they are and get the few hubs by broadcast; only the others are
    shuffled by their node.
    """
    is_hub = F.col("n") > HUB_LINKS
    hubs = F.broadcast(nodes.where(is_hub).select(end, "m"))
    others = links.join(hubs, end, "left_anti").join(nodes.where(~is_hub).select(end, "m"), end)
    return links.join(hubs, end).select("hi", "lo", "m").unionByName(others.select("hi", "lo", "m"))


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of the two-column ``links``: the smallest node reachable from it.

    Alternating star contraction: each round hangs every node's larger
    neighbours on its smallest neighbour, then every node's smaller neighbours
    on the smallest of them. Paths at least halve per round, so long chains
    finish in about the logarithm of their length, and the links only shrink.
    Rounds go on until the links no longer change. Self links and rows with a
    null end are ignored; nodes without links do not appear.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    stars = materialize(
        links.where(first != second).select(F.greatest(first, second).alias("hi"), F.least(first, second).alias("lo")).distinct()
    )
    before = None
    while True:
        ends = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        around = [F.min("lo").alias("m"), F.count(F.lit(1)).alias("n")]
        smallest = materialize(ends.groupBy(F.col("hi").alias("lo")).agg(*around))
        large = materialize(_with_smallest(stars, smallest, "lo").select("hi", F.least("lo", "m").alias("lo")).distinct())
        roots = materialize(large.groupBy("hi").agg(*around))
        small = (
            _with_smallest(large, roots, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        seen = Observation()
        nxt = materialize(
            small.observe(
                seen, F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(F.xxhash64("hi", "lo"), 24)).alias("checksum")
            )
        )
        after = (seen.get["n"], seen.get["checksum"])
        stars = nxt
        if after == before or after[0] == 0:
            break
        before = after
    roots = stars.select(F.col("lo").alias("node")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def connected_components(rows: DataFrame) -> DataFrame:
    """(number, component): component is the smallest number reachable from it, direction ignored."""
    linked = link_components(rows.select("src", "dst"))
    return (
        graph_vertices(rows)
        .join(linked.withColumnRenamed("node", "v"), "v", "left")
        .select(F.col("v").alias("number"), F.coalesce("component", "v").alias("component"))
    )


def _stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` written to the checkpoint folder in buckets of ``key``: joins on it read the files without a shuffle."""
    spark, name = df.sparkSession, unique_table_name("edges")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    rows.option("path", new_work_dir(spark, "edges")).saveAsTable(name)
    return spark.table(name)


def page_rank(
    rows: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, max_iterations: int = 300
) -> DataFrame:
    """(number, rank) solving rank = (1-d)/N + d * (incoming weighted rank + dangling rank / N).

    Edge weights are row counts from ``src`` to ``dst`` (self calls excluded).
    Iterates until the largest relative change of any rank is below
    ``tolerance``; ranks add up to 1. The rank mass of vertices without
    outgoing edges is observed on the pass that writes the ranks, so each
    iteration is one job. Edges are stored by their source, so an iteration
    shuffles ranks and sums, never the edges.
    """
    weights = rows.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = _stored_by(join_groups(weights, out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "src")
    vertices = materialize(
        graph_vertices(rows)
        .join(out.select(F.col("src").alias("v"), F.lit(False).alias("_has_out")), "v", "left")
        .select("v", F.col("_has_out").isNull().alias("dangling"))
    )
    n = vertices.count()
    dangling_mass = vertices.where(F.col("dangling")).count() / n
    steps = _Iterations(vertices.select("v", "dangling", F.lit(1.0 / n).alias("rank")))
    ranks = steps.current
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        incoming = (
            edges.join(ranks.select(F.col("v").alias("src"), "rank"), "src", "inner")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + dangling_mass / n)
        updated = ranks.join(incoming, "v", "left").select(
            "v", "dangling", new_rank.alias("rank"), F.col("rank").alias("_old")
        )
        seen = Observation()
        updated = updated.observe(
            seen,
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling_mass"),
        )
        ranks = steps.advance(updated.select("v", "dangling", "rank"))
        metrics = seen.get
        dangling_mass = metrics["dangling_mass"]
        if metrics["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} iterations")
    return ranks.select(F.col("v").alias("number"), "rank")
