"""Connected components and reachability using iterative joins.

Adjacency lists are never collected. Each iteration is checkpointed to truncate the lineage,
so losing an executor requires recomputing at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from salesmill.operators.grouping import subtotals
from salesmill.operators.sizing import prepare_lookup
from salesmill.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``links`` has two columns, the endpoints of an undirected edge. Roots have no row of their own.
    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014): the edge count never grows, and long chains shrink
    geometrically.
    """
    src, dst = links.columns
    oriented_edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_neighbour = edges.join(_min_neighbours(edges), "node")
    return with_min_neighbour.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("edges"), bool_or(col("role") == "node").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("edges") > 1)).isEmpty()


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all distinct node pairs with a path from ``origin`` to ``reached``, excluding self-pairs.

    ``edges`` has two columns, the source and destination of a directed edge; cycles are allowed. Each
    iteration doubles the distance covered by extending only the frontier, the longest known shortest paths.
    """
    paths = _keep_shortest_paths(
        edges.toDF("origin", "reached").withColumn("distance", lit(1).cast("long"))
    )
    max_distance = 1
    while not (frontier := paths.filter(col("distance") == max_distance)).isEmpty():
        suffixes = paths.select(
            col("origin").alias("via"),
            "reached",
            (col("distance") + max_distance).alias("distance"),
        )
        extended_paths = (
            frontier.select("origin", col("reached").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        paths = _keep_shortest_paths(paths.unionByName(extended_paths))
        max_distance *= 2
    return paths.drop("distance")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.filter(col("origin") != col("reached"))
    return materialize(
        without_self_loops.groupBy("origin", "reached").agg(
            F.min("distance").alias("distance")
        )
    )


def upstream_sums(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``node`` in ``amounts``, sum the other columns over that node and all nodes that can reach it.

    ``edges`` has two columns, the source and destination of a directed edge between these nodes. Removing
    the outgoing edges of nodes with out-degree above 1, and one edge of each remaining cycle, leaves a
    forest that is aggregated by pointer doubling. Reachable nodes are enumerated only for tree roots,
    so the row count stays linear in the length of a chain or cycle.
    """
    sum_columns = {name: name for name in amounts.columns if name != "node"}
    edges = materialize(
        edges.toDF("node", "up").filter(col("node") != col("up")).distinct()
    )
    single_parent_edges = materialize(
        edges.join(
            edges.groupBy("node").count().filter("count > 1"), "node", "left_anti"
        )
    )
    tree_edges = materialize(
        single_parent_edges.join(
            _min_node_per_cycle(single_parent_edges), "node", "left_anti"
        )
    )

    subtree_sums = amounts
    roots = amounts.select("node", col("node").alias("root"))
    jump_tables = []
    jump_table = tree_edges
    while not jump_table.isEmpty():
        jump_tables.append(jump_table)
        subtree_sums = materialize(
            subtotals(
                subtree_sums.unionByName(_move_to_ancestors(subtree_sums, jump_table)),
                ["node"],
                **sum_columns,
            )
        )
        jump_table = materialize(
            jump_table.join(jump_table.toDF("up", "onward"), "up").select(
                "node", col("onward").alias("up")
            )
        )
    for jump_table in reversed(jump_tables):
        roots = roots.join(jump_table.toDF("root", "up"), "root", "left").selectExpr(
            "node", "coalesce(up, root) AS root"
        )
    roots = materialize(roots)

    non_tree_edges = edges.join(tree_edges, "node", "left_anti").toDF("via", "node")
    root_closure = transitive_closure(
        non_tree_edges.join(roots, "node").select("via", "root")
    ).toDF("origin", "via")
    reachable = (
        root_closure.union(non_tree_edges.select("via", "via"))
        .join(non_tree_edges, "via")
        .select("node", "origin")
        .distinct()
    )
    for jump_table in jump_tables:
        reachable = materialize(
            reachable.unionByName(_move_to_ancestors(reachable, jump_table)).distinct()
        )

    # If a node is reachable from its own root, the tree total replaces its subtree sum to avoid double counting.
    cycle_nodes = reachable.join(
        roots.toDF("node", "origin"), ["node", "origin"], "left_semi"
    )
    tree_totals = reachable.join(
        subtree_sums.withColumnRenamed("node", "origin"), "origin"
    ).drop("origin")
    return subtotals(
        subtree_sums.join(cycle_nodes, "node", "left_anti").unionByName(tree_totals),
        ["node"],
        **sum_columns,
    )


def _move_to_ancestors(df: DataFrame, jump_table: DataFrame) -> DataFrame:
    return df.join(jump_table, "node").drop("node").withColumnRenamed("up", "node")


def _min_node_per_cycle(edges: DataFrame) -> DataFrame:
    """Return the smallest ``node`` of each cycle, given out-degree at most 1. Walks terminate unless they enter a cycle."""
    walks = edges.withColumn("lowest", col("up"))
    walk_length = 1
    previous_count = None
    while (count := walks.count()) and (
        count != previous_count or walk_length < walks.select("up").distinct().count()
    ):
        extended_walks = walks.join(walks.toDF("up", "onward", "onward_lowest"), "up")
        walks = materialize(
            extended_walks.selectExpr(
                "node", "onward AS up", "least(lowest, onward_lowest) AS lowest"
            )
        )
        walk_length = 2 * walk_length
        previous_count = count
    return walks.filter(col("node") == col("lowest")).select("node")
