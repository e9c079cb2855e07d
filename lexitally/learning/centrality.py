"""PageRank on the word adjacency graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lexitally.operators.associations import PAIR_COLUMNS, word_pairs
from lexitally.operators.joins import salted_join
from lexitally.storage.scratch import checkpoint, store

DAMPING = 0.85
LINKS_PER_LANE = 10_000
EDGES_PER_TASK = 2_000_000
MAX_ITERATIONS = 100


def build_word_edges(lines: DataFrame) -> DataFrame:
    """Build ``word`` to ``neighbour`` edges in both directions, weighted by adjacency count."""
    pairs = word_pairs(lines).filter(col(PAIR_COLUMNS[0]) != col(PAIR_COLUMNS[1]))
    undirected = store(
        pairs.groupBy(
            least(*PAIR_COLUMNS).alias("a"), greatest(*PAIR_COLUMNS).alias("b")
        ).count()
    )
    directed = undirected.select("a", "b", "count").union(
        undirected.select("b", "a", "count")
    )
    return directed.toDF("word", "neighbour", "weight")


def word_centrality(lines: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Compute ``neighbours``, ``strength`` and PageRank ``score`` for every word with an edge.

    The graph is undirected, so the PageRank system is symmetric once scaled by strength. It is
    therefore solved by conjugate gradients, in about a third of the passes that power iteration
    takes. Edges are partitioned once and cached; only scores are shuffled.

    Args:
        tolerance: Maximum relative error of any score, guaranteed by a bound on the residual.
    """
    edges = build_word_edges(lines)
    aggregates = [count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    vertices = store(edges.groupBy("word").agg(*aggregates))
    n_vertices, n_edges, total_strength = vertices.agg(
        count("*"), F.sum("neighbours"), F.sum("strength")
    ).first()
    if n_vertices == 0:
        return vertices.withColumn("score", lit(0.0))

    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    adjacency = _chunk_adjacency_lists(
        edges, vertices, max(parallelism, n_edges // EDGES_PER_TASK)
    ).persist()
    try:
        scores = _solve(
            adjacency,
            vertices,
            1 / n_vertices,
            col("strength") / total_strength,
            tolerance,
        )
    finally:
        adjacency.unpersist()
    return scores.select(*vertices.columns, "score")


def _chunk_count() -> Column:
    return ceil(col("neighbours") / LINKS_PER_LANE)


def _chunk_adjacency_lists(
    edges: DataFrame, vertices: DataFrame, n_partitions: int
) -> DataFrame:
    """Split adjacency lists into chunks so that high-degree words are spread across tasks."""
    joined = salted_join(
        edges, vertices, ["word"], fact_rows="neighbours", spread_by="neighbour"
    )
    transition_prob = (col("weight") / col("strength")).alias("share")
    salted = joined.withColumn("lane", pmod(xxhash64("neighbour"), _chunk_count()))
    chunks = salted.repartition(n_partitions, "word", "lane").groupBy("word", "lane")
    return chunks.agg(collect_list(struct("neighbour", transition_prob)).alias("links"))


def _apply_pagerank_operator(
    adjacency: DataFrame, state: DataFrame, column: str
) -> DataFrame:
    """Add ``image``: each word's ``column`` value minus the damped inflow from its neighbours."""
    chunk_id = explode(sequence(lit(0), _chunk_count() - 1)).alias("lane")
    sources = state.select("word", column, chunk_id).hint("shuffle_hash")
    inflow = (
        adjacency.join(sources, ["word", "lane"])
        .select(column, inline("links"))
        .groupBy(col("neighbour").alias("word"))
        .agg(F.sum(col(column) * col("share")).alias("inflow"))
    )
    image = (col(column) - DAMPING * col("inflow")).alias("image")
    return checkpoint(
        state.join(inflow.hint("shuffle_hash"), "word").select(*state.columns, image)
    )


def _solve(
    adjacency: DataFrame,
    vertices: DataFrame,
    uniform_prob: float,
    strength_share: Column,
    tolerance: float,
) -> DataFrame:
    score, residual, direction, image = map(
        col, ("score", "residual", "direction", "image")
    )
    restart_prob = (1 - DAMPING) * uniform_prob

    def inner_product(left: Column, right: Column) -> Column:
        return F.sum(left * right / col("strength"))

    # If every residual is within e * (1 - DAMPING) * (uniform_prob + strength_share), the error is
    # within e * (score + strength_share), since the inverse of the system matrix is non-negative.
    max_residual = F.max(F.abs(residual) / (uniform_prob + strength_share)) / (
        1 - DAMPING
    )
    error_bound = max_residual * (
        1 + F.max(strength_share / greatest(score, lit(restart_prob)))
    )

    initial_state = vertices.withColumn(
        "score", restart_prob + DAMPING * strength_share
    )
    state = _apply_pagerank_operator(adjacency, initial_state, "score").withColumns(
        {"residual": restart_prob - image, "direction": lit(0.0)}
    )
    previous_sq_norm = 1.0
    for _ in range(MAX_ITERATIONS):
        sq_norm, error = state.agg(
            inner_product(residual, residual), error_bound
        ).first()
        if error <= tolerance:
            return state
        with_direction = state.withColumn(
            "direction", residual + sq_norm / previous_sq_norm * direction
        )
        state = _apply_pagerank_operator(
            adjacency, with_direction.drop("image"), "direction"
        )
        step_size = sq_norm / state.agg(inner_product(direction, image)).first()[0]
        state = state.withColumns(
            {
                "score": score + step_size * direction,
                "residual": residual - step_size * image,
            }
        )
        previous_sq_norm = sq_norm
    raise ArithmeticError(
        f"Centrality is not within {tolerance} after {MAX_ITERATIONS} steps"
    )
