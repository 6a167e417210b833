"""Strongly connected components of a directed graph of any size.

Edges that cannot lie on a cycle are trimmed first, and what remains is cut into *pieces* that no
component crosses (Fleischer, Hendrickson and Pinar, 2000; Hong, Rodia and Olukotun, 2013). Pieces that are
counted as small are solved in tasks, side by side. The others are cut with joins, all of them at once:

1. A search forwards and backwards from the busiest vertex of each piece takes out the component around a
   dealer, and with it the hottest join key. What was reached only forwards, only backwards or not at all is
   a new piece. Every graph is cut like this, whatever its size, unless a scope has cut it already.
2. These pieces fall apart into islands that no edge connects, so separate circles go to separate tasks.
3. A piece that defies both, such as a very long cycle, is split by labels (Yan et al., 2014). Every vertex
   learns the lowest vertex upstream of it and the lowest downstream. Where the two are the same, the vertex
   is in that one's component; otherwise its component lies among the vertices with the same pair. Busy
   vertices are numbered lowest and the others at random, so few such splits are needed.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.kernels.cycles import find_cyclic_vertices, reached_vertices
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.operators.islands import find_component_roots
from tapewatch.settings import (
    MAX_BROADCAST_ROWS,
    MAX_EDGES_PER_TASK,
    estimate_task_count,
)
from tapewatch.sources.storage import (
    Materializer,
    checkpoint,
    observed_checkpoint,
    scratch_tables,
)

# The ids of monotonically_increasing_id() stay below this for up to eight million partitions.
_IDS_PER_DEGREE_CLASS = 1 << 56

# A pass of the search makes several hops, which share one exchange of the edges. A larger graph is deeper, so a
# search has these passes or, if that is more, one for each doubling of the edges still open. One that outlasts
# them is on a very long path, which the split by labels crosses in logarithmic time.
_HOPS_PER_PASS, _SEARCH_PASSES = 3, 10

# Searches after which a piece that is still large is split by labels.
_MAX_SEARCH_ROUNDS = 3

# A task solves this many edges in less time than it takes to start the jobs that would find their islands.
_SMALL_GRAPH_EDGE_THRESHOLD = 20_000

_FORWARDS, _BACKWARDS, _BOTH_WAYS = 1, 2, 3


def find_strongly_connected_components(
    edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Each ``vertex`` on a cycle through another vertex, with the lowest of its component as ``root``.

    ``edges`` has distinct ``src`` and ``dst`` pairs and is read more than once. Each value of the
    ``scope`` columns is a graph of its own.
    """
    links = edges.filter("src != dst").select(
        *scope, "src", "dst", F.xxhash64(F.lit(0), *scope).alias("piece")
    )
    trimmed = checkpoint(_trim_sources_and_sinks(links, scope))
    return (
        _find_subgraph_components(trimmed, scope, _MAX_SEARCH_ROUNDS)
        if scope
        else _extract_pivot_components(trimmed, scope, _MAX_SEARCH_ROUNDS)
    )


def find_components_through_edges(edges: DataFrame, new: DataFrame) -> DataFrame:
    """``strongly_connected`` for a graph in which every cycle passes through one of the ``new`` edges.

    One search starts from all of those at once, and only what lies both after and before one is solved.
    """
    links = edges.filter("src != dst").withColumn("piece", F.lit(0).cast("long"))
    reached = _search_from_pivots(
        links,
        _to_bidirectional_edges(new.filter("src != dst")).drop("sender").distinct(),
        [],
    )
    if reached is None:
        return _solve_large_pieces(checkpoint(_trim_sources_and_sinks(links, [])), [])
    region, seen = observed_checkpoint(
        _filter_same_reachability_edges(links, reached, []).filter(
            F.col("ways") == _BOTH_WAYS
        )
    )
    return _find_subgraph_components(
        _partition_by_weak_component(region.drop("ways"), [], seen.rows),
        [],
        _MAX_SEARCH_ROUNDS,
    )


def _trim_sources_and_sinks(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep the edges between vertices that have both an incoming and an outgoing edge."""
    ends = edges.select(
        *scope, F.posexplode(F.array("src", "dst")).alias("end", "vertex")
    )
    roles = ends.groupBy(*scope, "vertex").agg(
        (F.min("end") < F.max("end")).alias("both")
    )
    inner = prepare_lookup_table(roles.filter("both").drop("both"))
    for end in ("src", "dst"):
        edges = edges.join(
            inner.withColumnRenamed("vertex", end), [*scope, end], "left_semi"
        )
    return edges


def _to_bidirectional_edges(edges: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Each edge as a way from a ``sender`` to a ``vertex``, once ``forward`` and once not."""
    return edges.select(
        *kept,
        F.expr(
            "stack(2, true, src, dst, false, dst, src) as (forward, sender, vertex)"
        ),
    )


def _select_max_degree_pivots(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The vertex of each piece that has the most edges, once for each direction. Ties are broken at random."""
    degrees = (
        _to_bidirectional_edges(edges, [*scope, "piece"])
        .groupBy(*scope, "piece", "vertex")
        .count()
    )
    best = degrees.groupBy(*scope, "piece").agg(
        F.max(F.struct("count", F.xxhash64("vertex"), "vertex")).alias("best")
    )
    return best.select(
        *scope, F.explode(F.lit([True, False])).alias("forward"), "best.vertex"
    )


def _ahead(arcs: DataFrame, frontier: DataFrame, scope: Sequence[str]) -> DataFrame:
    senders = frontier.select(*scope, "forward", F.col("vertex").alias("sender"))
    return arcs.join(senders, senders.columns).drop("sender")


def _search_from_pivots(
    edges: DataFrame, pivots: DataFrame, scope: Sequence[str]
) -> DataFrame | None:
    """Each ``vertex`` with the ``ways`` in which it is reached from any pivot. None if the search takes too long.

    A vertex is expanded at the hop after that which first reached it, and so only once in each direction. A pass sets
    aside what it reached, together with the arcs that lead there, so the next one starts from the frontier alone.
    Once the arcs still open are counted as few enough, tasks follow the last thin paths to their ends.
    """
    arcs = _to_bidirectional_edges(edges, scope)
    way = [*scope, "forward"]
    hop = F.col("hop")
    with scratch_tables(edges.sparkSession) as store:
        found = [frontier := store(pivots)]
        while True:
            reached = store(_spread(arcs, frontier, scope))
            found.append(reached.filter(hop > 0).drop("hop"))
            frontier = reached.filter(hop == _HOPS_PER_PASS).drop("hop")
            if frontier.isEmpty():
                break
            arcs = store(arcs.join(reached, [*way, "vertex"], "left_anti"))
            still_open = arcs.groupBy(*way).count().agg(F.max("count")).first()[0] or 0
            if still_open <= MAX_EDGES_PER_TASK.of(edges.sparkSession):
                rest = arcs.unionByName(frontier, allowMissingColumns=True).groupBy(
                    *way
                )
                found.append(
                    rest.applyInArrow(
                        reached_vertices, arcs.drop("sender").schema.toNullable()
                    )
                )
                break
            if len(found) > max(_SEARCH_PASSES, still_open.bit_length()):
                return None
        ways = F.sum(F.when(F.col("forward"), _FORWARDS).otherwise(_BACKWARDS))
        return prepare_lookup_table(
            reduce(DataFrame.unionByName, found)
            .groupBy(*scope, "vertex")
            .agg(ways.alias("ways"))
        )


def _spread(arcs: DataFrame, frontier: DataFrame, scope: Sequence[str]) -> DataFrame:
    """One pass: the frontier and what lies within a few hops of it, each with the ``hop`` that first reached it."""
    reached = frontier.withColumn("hop", F.lit(0))
    hop = F.col("hop")
    for done in range(_HOPS_PER_PASS):
        visits = _ahead(arcs, reached.filter(hop == done), scope).withColumn(
            "hop", F.lit(done + 1)
        )
        reached = (
            reached.unionByName(visits)
            .groupBy(*scope, "forward", "vertex")
            .agg(F.min(hop).alias("hop"))
        )
    return reached


def _filter_same_reachability_edges(
    edges: DataFrame, reached: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """The edges between vertices that a search reached in the same ``ways``, or in none. No cycle uses any other."""
    for end, ways in (("src", "ways"), ("dst", "_ways")):
        edges = edges.join(
            reached.toDF(*scope, end, ways), [*scope, end], "left"
        ).fillna({ways: 0})
    return edges.filter("ways = _ways").drop("_ways")


def _extract_pivot_components(
    edges: DataFrame, scope: Sequence[str], searches: int
) -> DataFrame:
    """Take the component of its busiest vertex out of every piece, and solve what is left."""
    reached = (
        _search_from_pivots(edges, _select_max_degree_pivots(edges, scope), scope)
        if searches
        else None
    )
    if reached is None:
        return _solve_large_pieces(edges, scope)
    piece = [*scope, "piece"]
    is_inside = F.col("ways") == _BOTH_WAYS
    alike, seen = observed_checkpoint(
        _filter_same_reachability_edges(edges, reached, scope),
        rest=F.count_if(~is_inside),
    )
    members = (
        alike.filter(is_inside).select(*piece, F.col("src").alias("vertex")).distinct()
    )
    named = members.join(
        prepare_lookup_table(
            members.groupBy(*piece).agg(F.min("vertex").alias("root"))
        ),
        piece,
    )
    rest = (
        alike.filter(~is_inside)
        .withColumn("piece", F.xxhash64("piece", "ways"))
        .drop("ways")
    )
    return _find_subgraph_components(
        _partition_by_weak_component(rest, scope, seen.rest), scope, searches - 1
    ).unionByName(named.drop("piece"))


def _partition_by_weak_component(
    edges: DataFrame, scope: Sequence[str], count: int
) -> DataFrame:
    """Make a piece of each group of these ``count`` edges that hangs together, whatever their direction."""
    if count <= min(
        _SMALL_GRAPH_EDGE_THRESHOLD, MAX_EDGES_PER_TASK.of(edges.sparkSession)
    ):
        return edges
    with scratch_tables(edges.sparkSession) as store:
        # Two vertices with one hash would only put two islands into one piece.
        ends = {"one": F.xxhash64(*scope, "src"), "other": F.xxhash64(*scope, "dst")}
        links = store(_trim_sources_and_sinks(edges, scope).withColumns(ends))
        rooted = links.join(
            find_component_roots(links, store).withColumnRenamed("node", "one"),
            "one",
            "left",
        )
        return checkpoint(
            rooted.select(
                *scope,
                "src",
                "dst",
                F.xxhash64(F.coalesce("root", "one")).alias("piece"),
            )
        )


def _find_subgraph_components(
    edges: DataFrame, scope: Sequence[str], searches: int
) -> DataFrame:
    solved, large = _solve_small_pieces(edges, scope)
    return (
        solved
        if large is None
        else solved.unionByName(
            _extract_pivot_components(checkpoint(large), scope, searches)
        )
    )


def _solve_small_pieces(
    edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """The components of the pieces that fit in a task, and the edges of the others, if any."""
    limit = MAX_EDGES_PER_TASK.of(edges.sparkSession)
    total = edges.count()
    large = None
    if total > limit:
        oversized = checkpoint(
            edges.groupBy("piece")
            .count()
            .filter(F.col("count") > limit)
            .select("piece")
        )
        if not oversized.isEmpty():
            oversized = prepare_lookup_table(oversized)
            edges, large = edges.join(oversized, "piece", "left_anti"), edges.join(
                oversized, "piece", "left_semi"
            )

    bundles = max(estimate_task_count(edges), ceil(2 * total / limit))
    schema = edges.select(
        *scope, F.col("src").alias("vertex"), F.col("dst").alias("root")
    ).schema.toNullable()
    bundled = edges.withColumn("piece", F.pmod("piece", F.lit(bundles)))
    return (
        bundled.groupBy("piece").applyInArrow(
            lambda bundle: find_cyclic_vertices(bundle, scope), schema
        ),
        large,
    )


def _solve_large_pieces(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    with scratch_tables(edges.sparkSession) as store:
        vertices, edges = _assign_ids_by_degree(edges, scope, store)
        found = []
        while edges is not None:
            labels = store(_propagate_min_labels(edges, store))
            found.append(
                labels.filter("upstream = downstream").select("vertex", "upstream")
            )
            solved, edges = _solve_small_pieces(
                store(
                    _trim_sources_and_sinks(
                        store(_partition_edges_by_label(edges, labels)), []
                    )
                ),
                [],
            )
            found.append(solved)

        members = store(
            reduce(DataFrame.union, found).toDF("id", "component").join(vertices, "id")
        )
        components = members.groupBy("component").agg(
            F.min("vertex").alias("root"), F.count("*").alias("size")
        )
        named = members.join(
            prepare_lookup_table(components.filter("size > 1")), "component"
        )
        return checkpoint(named.select(*scope, "vertex", "root"))


def _assign_ids_by_degree(
    edges: DataFrame, scope: Sequence[str], store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Each vertex with an ``id`` that falls with its degree and then follows its hash, and the edges between ids."""
    ends = edges.select(*scope, F.explode(F.array("src", "dst")).alias("vertex"))
    shuffled = (
        ends.groupBy(*ends.columns)
        .count()
        .sortWithinPartitions(F.xxhash64(*ends.columns), *ends.columns)
    )
    number = (
        F.monotonically_increasing_id()
        - F.floor(F.log2("count")) * _IDS_PER_DEGREE_CLASS
    )
    vertices = store(shuffled.select(*ends.columns, number.alias("id")))
    for end in ("src", "dst"):
        edges = edges.join(vertices.withColumnRenamed("vertex", end), [*scope, end])
        edges = edges.withColumn(end, F.col("id")).drop("id")
    return vertices, store(edges.select("src", "dst"))


def _partition_edges_by_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges between unsolved vertices with the same pair of labels, which names their ``piece``."""
    unsolved = labels.filter("upstream != downstream").select(
        "vertex", F.xxhash64("upstream", "downstream")
    )
    leaving = edges.select("src", "dst").join(unsolved.toDF("src", "piece"), "src")
    return leaving.join(unsolved.toDF("dst", "piece"), ["dst", "piece"], "left_semi")


def _propagate_min_labels(edges: DataFrame, store: Materializer) -> DataFrame:
    """For each ``vertex``, the lowest that reaches it (``upstream``) and that it reaches (``downstream``).

    Both directions spread in the same jobs. A vertex takes labels from its neighbours and from
    the vertex that its label names; that shortcut crosses a long cycle in logarithmic time.
    """
    arcs = _to_bidirectional_edges(edges)
    own = arcs.select(
        "forward", F.col("sender").alias("vertex"), F.col("sender").alias("label")
    )
    heard = arcs.select("forward", "vertex", F.least("sender", "vertex").alias("label"))
    labels = (
        own.union(heard).groupBy("forward", "vertex").agg(F.min("label").alias("label"))
    )
    labels = store(labels.withColumn("changed", F.col("label") < F.col("vertex")))
    while pending := labels.filter("changed").count():
        news = labels.filter("changed").select(
            "forward", F.col("vertex").alias("sender"), "label"
        )
        if pending <= MAX_BROADCAST_ROWS.of(edges.sparkSession):
            news = F.broadcast(news)
        listeners = arcs.union(labels.select("forward", "label", "vertex"))
        told = listeners.join(news, ["forward", "sender"]).select(
            "forward", "vertex", "label"
        )
        named = (
            labels.filter("label < vertex")
            .select("forward", "vertex", "label")
            .toDF("forward", "label", "lower")
        )
        offers = told.union(
            named.join(news, ["forward", "label"]).select("forward", "sender", "lower")
        )
        known = labels.select(
            "forward", "vertex", "label", F.col("label").alias("before")
        )
        lowest = known.unionByName(offers, allowMissingColumns=True).groupBy(
            "forward", "vertex"
        )
        labels = store(
            lowest.agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("before")).alias("changed"),
            )
        )
    return labels.groupBy("vertex").agg(
        F.min(F.when(F.col("forward"), F.col("label"))).alias("upstream"),
        F.min(F.when(~F.col("forward"), F.col("label"))).alias("downstream"),
    )
