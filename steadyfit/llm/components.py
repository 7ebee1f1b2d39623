"""Connected components of a distributed graph."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit.llm.frames import stash
from steadyfit.llm.kernels.graphs import find_component_labels

_LABELS_SCHEMA = "node BIGINT, component BIGINT"


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the lowest reachable node id.

    Each round contracts the graph by mapping every node to the minimum of itself and its
    neighbours. Rounds alternate between ordering by id, which collapses a star in one step, and
    random ordering, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020).
    Adjacency lists are never collected. Once at most `max_local_edges` edges remain, a single task
    resolves them to avoid many tiny rounds.

    `edges` is read several times, so it should be materialized.
    """
    n_nodes, mappings = 2 * edges.count(), []
    while True:
        neighbours = edges.selectExpr(
            "explode(array(a, b)) AS node", "explode(array(a, b)) AS choice"
        )
        sort_key = (
            F.xxhash64("choice", F.lit(len(mappings)))
            if len(mappings) % 2
            else F.col("choice")
        )
        mapping = neighbours.groupBy("node").agg(
            F.min_by("choice", sort_key).alias("component")
        )
        mappings.append(stash(mapping, n_nodes).rows)
        contracted = relabel(
            relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        distinct_edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, n_edges, _ = stash(distinct_edges, n_nodes)
        if n_edges <= max_local_edges:
            break
    labels = edges.coalesce(1).mapInArrow(_resolve_local_components, _LABELS_SCHEMA)
    for previous_mapping in reversed(mappings):
        labels = stash(relabel(previous_mapping, "component", labels), n_nodes).rows
    if len(mappings) == 1:
        return labels
    # A randomised round may have picked a representative other than the lowest node id.
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return stash(
        relabel(labels, "component", stash(min_nodes, n_nodes).rows), n_nodes
    ).rows


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `labels` with its `component`."""
    joined = rows.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        rows.columns
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        labels = find_component_labels(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(labels), names=["node", "component"])
