"""Process a backlog in separately committed batches, so an interruption loses at most one batch."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.sources.commits import CommitTable
from steadyfit.sources.workspace import materialize_and_measure

ITEMS_PER_COMMIT = 1_000_000

# Each batch rescans the input, so cap the batch count and let batches grow for large backlogs.
_MAX_BATCHES = 8


def process_in_batches(
    pending: DataFrame,
    key: str,
    process_batch: Callable[[DataFrame, Column], DataFrame],
    results: CommitTable,
    items_per_commit: int = ITEMS_PER_COMMIT,
) -> None:
    """Process pending items and append to `results`. Items with the same `key` share a batch.

    `process_batch` receives a batch's items and the predicate on `key` that selected them. Applying
    the predicate when scanning other tables keeps rows from other batches out of every shuffle.
    """
    pending, metrics = materialize_and_measure(pending, n_items="count(*)")
    n_batches = min(math.ceil(metrics["n_items"] / items_per_commit), _MAX_BATCHES)
    for batch_index in range(n_batches):
        in_batch = (
            F.pmod(F.xxhash64(F.lit("instalment"), key), n_batches) == batch_index
        )
        results.append(process_batch(pending.filter(in_batch), in_batch))
