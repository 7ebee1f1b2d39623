"""Restore the original files from the text lines archived in the `csv_lines` table."""

import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions.csv_text import has_text
from steadyfit.functions.naming import alias_columns
from steadyfit.operators.lookup import Lookup
from steadyfit.sources.commits import CommitFolder
from steadyfit.sources.csv_points import WITHOUT_CHECKSUM_FILES, read_points
from steadyfit.sources.small_files import is_mounted, write_to_mount
from steadyfit.sources.workspace import hadoop_path

SOURCE_FILE_KEYS = ["csv_path", "file_no"]


class LineArchive:
    """An archive of files, each of which is restored to a partition folder `file=<file_key>`.

    A `csv_path` may contain arbitrary text, so folder names use its hash. A large file is written
    by several tasks, as part files that each start with its header.
    """

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        self._lines = lines
        self._n_tasks = settings.task_count(self.spark)
        lines_per_part = settings.max_group_rows(self.spark)
        file_aggs = {
            "file_key": "concat(left(sha2(csv_path, 256), 32), '_', file_no)",
            "header_no": F.min(F.when(has_text(F.col("line_text")), F.col("line_no"))),
            "n_parts": f"least(ceil(count(*) / {lines_per_part}), {self._n_tasks})",
            "file_bytes": "sum(octet_length(line_text) + 1)",
        }
        self._files = Lookup(
            lines.groupBy(SOURCE_FILE_KEYS).agg(*alias_columns(file_aggs)),
            SOURCE_FILE_KEYS,
        )

    def read_points(self, root: str) -> DataFrame:
        """Restore all files to a new folder under `root` and parse each using its own header."""
        folder = CommitFolder(self.spark, root).commit(
            partial(self._write, self._files), full=True
        )
        return self.identify(read_points(self.spark, folder))

    def deliver(self, inbox: str, staging: str, done: DataFrame) -> Iterator[None]:
        """Deliver the files not listed in `done` to the inbox, yielding after each batch.

        Each batch is written under `staging` and moved by a single rename, so readers never see
        a partial file.
        """
        pending = self._files.rows.join(done, SOURCE_FILE_KEYS, "left_anti")
        pending = Lookup(
            pending, SOURCE_FILE_KEYS, total="coalesce(sum(file_bytes), 0)"
        )
        if not pending.n_rows:
            return
        n_batches = (
            pending.measured["total"] // settings.max_batch_bytes(self.spark) + 1
        )
        n_batches = min(n_batches, pending.n_rows)
        run_id = uuid.uuid4().hex
        self._write(pending, f"{staging}/{run_id}", n_batches)
        for batch_no in range(n_batches):
            fs, staged_path = hadoop_path(
                self.spark, f"{staging}/{run_id}/delivery={batch_no}"
            )
            _, target_path = hadoop_path(self.spark, f"{inbox}/{run_id}-{batch_no}")
            if fs.exists(staged_path):
                if not (
                    fs.mkdirs(target_path.getParent())
                    and fs.rename(staged_path, target_path)
                ):
                    raise OSError(f"could not deliver files to {inbox}")
                yield

    def identify(self, df: DataFrame) -> DataFrame:
        """Replace `file`, the path of a restored part file, with its `csv_path` and `file_no`."""
        file_key = (
            "substring_index(substring_index(file, '/file=', -1), '/', 1) AS file_key"
        )
        joined = self._files.by(["file_key"]).join(df.selectExpr("*", file_key))
        return joined.select(
            *SOURCE_FILE_KEYS, *(name for name in df.columns if name != "file")
        )

    def _write(self, files: Lookup, folder: str, n_batches: int = 1) -> None:
        """Write each part of a file in a separate task, replicating the header to every part."""
        hashed_part = "array(pmod(xxhash64(line_no), n_parts))"
        all_parts = "sequence(0, n_parts - 1)"
        part = F.expr(
            f"explode(if(line_no = header_no, {all_parts}, {hashed_part})) AS part"
        )
        partition_id = F.expr(f"int(pmod(hash(file) + part, {self._n_tasks}))")
        partition_cols = ["delivery", "file"]
        lines = (
            files.join(self._lines)
            .select(F.col("file_key").alias("file"), part, "line_no", "line_text")
            .repartitionById(self._n_tasks, partition_id)
            .withColumn("delivery", F.pmod(F.xxhash64("file"), n_batches))
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line_text")
        )
        if is_mounted(self.spark, folder):
            write_to_mount(
                lines, folder, partition_cols, F.expr("nvl(line_text, '')"), "txt"
            )
        else:
            lines.write.options(**WITHOUT_CHECKSUM_FILES).partitionBy(
                *partition_cols
            ).text(folder)
