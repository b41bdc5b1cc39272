"""The station network: links between consecutive stops, and iterative
algorithms over it (connected parts, hop distances, random-walk rank).

Links are extracted from the departures in one pass (a window over each course
finds the stops with the next number), so the heavy work scales with
the timetable and the iterations run on the much smaller link table. Each
iteration is a few joins and aggregates; state is checkpointed to the shared
folder every few iterations so lineage stays short and a lost executor only
replays the last stretch.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.operators.components import component_labels
from linefold.session import shared_dir

CHECKPOINT_EVERY = 8


def distinct_stops(departures: DataFrame) -> DataFrame:
    """Distinct (course, stop_sequence, station), checkpointed: the one pass
    over the departures that the network queries need. The functions below
    accept either this table or the departures themselves."""
    shared_dir(departures.sparkSession)
    return departures.select("course", "stop_sequence", "station").distinct().checkpoint(eager=True)


def stations(departures: DataFrame) -> DataFrame:
    """Distinct station values."""
    return departures.select("station").distinct()


def directed_links(departures: DataFrame) -> DataFrame:
    """Distinct (src, dst) station pairs of consecutive stops of a course,
    from the lower to the higher stop number; self-links dropped. A window looks
    ahead within the course, so the stops are shuffled once and not joined."""
    ahead = Window.partitionBy("course").orderBy(F.col("stop_sequence").cast("bigint")).rangeBetween(1, 1)
    followed = departures.select(F.col("station").alias("src"), F.collect_set("station").over(ahead).alias("_next"))
    return followed.select("src", F.explode("_next").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def undirected_links(departures: DataFrame) -> DataFrame:
    """Both directions of every link, distinct."""
    d = directed_links(departures)
    return d.unionByName(d.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _stable(df: DataFrame, iteration: int) -> DataFrame:
    if iteration % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """station, component = smallest station of its connected part.

    A station without a link to another one is a part of its own.
    """
    labels = component_labels(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.join(labels.withColumnRenamed("node", "station"), "station", "left").select(
        "station", F.coalesce("component", "station").alias("component")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_stations"))
    return components.join(sizes, "component").select("station", "component", "n_stations")


def hops_from(nodes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """station, hops = fewest links from ``source``; unreachable stations and
    an unknown source give no rows. Breadth-first, one frontier per round."""
    shared_dir(nodes.sparkSession)
    edges = edges.checkpoint(eager=True)
    frontier = nodes.where(F.col("station") == F.lit(source)).select("station", F.lit(0).cast("bigint").alias("hops"))
    frontier = frontier.checkpoint(eager=True)
    reached = frontier
    for h in count(1):
        nxt = (
            frontier.join(edges, frontier.station == edges.src)
            .select(F.col("dst").alias("station"))
            .distinct()
            .join(reached.select("station"), "station", "left_anti")
            .select("station", F.lit(h).cast("bigint").alias("hops"))
            .checkpoint(eager=True)
        )
        if nxt.limit(1).count() == 0:
            break
        reached = _stable(reached.unionByName(nxt), h)
        frontier = nxt
    return reached


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    relative_tolerance: float = 5e-5,
    max_iterations: int = 2000,
    steps_per_check: int = 8,
) -> DataFrame:
    """station, rank: the stationary damped random walk over directed links.

    r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + m/N), where m is the
    rank held by stations without outgoing links. Iterated from the uniform
    vector.

    Each rank is kept as a per-station part p(v) plus one shared part c held
    by a virtual node (key NULL): r(v) = p(v) + c. One step is a single join
    of a static weighted edge table with the previous state and one
    aggregate:

    * p'(v) = d * (sum over u->v of p(u)/out(u) + c * s(v)), where
      s(v) = sum over u->v of 1/out(u) is precomputed;
    * c' = (1-d)/N + d/N * (sum of p over dangling stations + D * c).

    Because every step reads the previous state once, ``steps_per_check``
    steps run as one Spark job. After each such run the state is
    checkpointed and the L1 change of the last step is bounded; the L1
    error is at most d/(1-d) times that change, so iteration stops once the
    bound is below ``relative_tolerance`` times the smallest possible rank.
    Ranks that are not that exact after ``max_iterations`` are an error.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    links = links.checkpoint(eager=True)
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    flags = (
        nodes.join(out_deg.withColumnRenamed("src", "station"), "station", "left")
        .select("station", F.col("_out").isNull().alias("_dangling"))
        .checkpoint(eager=True)
    )
    n, n_dangling = flags.agg(F.count(F.lit(1)), F.count_if("_dangling")).first()
    if n == 0:
        return flags.select("station", F.lit(None).cast("double").alias("rank"))
    shared = F.lit(None).cast("string")
    one = spark.range(1)
    link_w = links.join(out_deg, "src").select("src", "dst", (1.0 / F.col("_out")).alias("_w"))
    inflow = link_w.groupBy("dst").agg(F.sum("_w").alias("_w"))
    edges = (
        link_w.select("src", "dst", "_w", F.lit(False).alias("_self"))
        .unionByName(inflow.select(shared.alias("src"), "dst", "_w", F.lit(False).alias("_self")))
        .unionByName(
            flags.where("_dangling").select(
                F.col("station").alias("src"), shared.alias("dst"), F.lit(1.0).alias("_w"), F.lit(False).alias("_self")
            )
        )
        .unionByName(one.select(shared.alias("src"), shared.alias("dst"), F.lit(float(n_dangling)).alias("_w"),
                                F.lit(False).alias("_self")))
        # Self rows carry each node's previous value for the change measure.
        .unionByName(flags.select(F.col("station").alias("src"), F.col("station").alias("dst"),
                                  F.lit(0.0).alias("_w"), F.lit(True).alias("_self")))
        .unionByName(one.select(shared.alias("src"), shared.alias("dst"), F.lit(0.0).alias("_w"),
                                F.lit(True).alias("_self")))
        .checkpoint(eager=True)
    )
    state = flags.select("station", F.lit(1.0 / n).alias("value")).unionByName(
        one.select(shared.alias("station"), F.lit(0.0).alias("value"))
    )
    stop_at = relative_tolerance * (1 - damping) / n * (1 - damping) / damping
    is_shared = F.col("station").isNull()
    for step in range(1, max_iterations + 1):
        prev = state.select(F.col("station").alias("_src"), "value")
        summed = (
            edges.join(prev, edges.src.eqNullSafe(prev._src))
            .groupBy(F.col("dst").alias("station"))
            .agg(
                F.sum(F.col("_w") * F.col("value")).alias("_in"),
                F.max(F.when(F.col("_self"), F.col("value"))).alias("_old"),
            )
        )
        value = F.when(is_shared, F.lit((1 - damping) / n) + (damping / n) * F.col("_in")).otherwise(
            damping * F.col("_in")
        )
        stepped = summed.select("station", value.alias("value"), "_old")
        if step % steps_per_check and step < max_iterations:
            state = stepped.select("station", "value")
            continue
        stepped = stepped.checkpoint(eager=True)
        dp, dc = stepped.agg(
            F.sum(F.when(~is_shared, F.abs(F.col("value") - F.col("_old")))),
            F.max(F.when(is_shared, F.col("value") - F.col("_old"))),
        ).first()
        state = stepped.select("station", "value")
        if (dp or 0.0) + n * abs(dc or 0.0) < stop_at:
            break
    else:
        raise RuntimeError(f"ranks are not stable after {max_iterations} steps; allow for more, or a larger tolerance")
    c = state.where(is_shared).first()["value"]
    return state.where(~is_shared).select("station", (F.col("value") + F.lit(c)).alias("rank"))
