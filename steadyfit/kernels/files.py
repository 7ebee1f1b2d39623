"""Write a task's lines as partitioned text files on a filesystem shared by all executors."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Characters to escape, and the missing-value marker, in Hive-style `key=value` directory names.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parts(
    batches: Iterable[pa.RecordBatch], root: str, extension: str, header: str
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with equal partition keys to this task's part file. Yields no rows.

    Each file is committed atomically under the same name on every attempt, so retries are
    idempotent.
    """
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05d}.{extension}"
    for partition_spec, chunks in groupby(_iter_partition_text(batches), itemgetter(0)):
        partition_dir = Path(
            root,
            *(
                f"{key}={_escape_partition_value(value)}"
                for key, value in partition_spec.items()
            ),
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        temp_path = partition_dir / f".{filename}.{task_context.taskAttemptId()}"
        with temp_path.open("wb") as file:
            file.write(header.encode())
            file.writelines(text for _, text in chunks)
        temp_path.replace(partition_dir / filename)
    yield from ()


def _iter_partition_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer]]:
    """Yield the partition keys and concatenated `text` for each run of equal keys in a batch."""
    for batch in filter(len, batches):
        keys, text = batch.drop_columns("text"), batch["text"]
        run_ends = np.unique(
            np.concatenate([pc.run_end_encode(key).run_ends for key in keys.columns])
        )
        runs = pa.ListArray.from_arrays(np.insert(run_ends, 0, 0), text)
        joined_text = pc.binary_join(runs, pa.scalar("", text.type))
        yield from zip(
            keys.take(run_ends - 1).to_pylist(),
            (run.as_buffer() for run in joined_text),
        )


def _escape_partition_value(value: str | None) -> str:
    return (
        _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else HIVE_DEFAULT_PARTITION
    )
