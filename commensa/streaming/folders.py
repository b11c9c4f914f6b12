"""Streams that watch a directory into which another tool moves completed files.

Spark's file source skips empty files, names that start with ``_`` or ``.``, and files modified over a week before the
newest one. Instead, a job lists the directory and appends new file names to a manifest (the ``ledger`` directory),
which the stream reads. Each file is ingested once, when its name first appears; later changes are ignored.
"""

import logging
import math
import threading
from typing import ClassVar

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from commensa.scaling.joins import anti_join
from commensa.schemas import LONG, STRING, make_schema
from commensa.scratch import materialize, scratch_scope
from commensa.sources.files import Folder
from commensa.sources.paths import exists, join_path, escape_glob
from commensa.streaming.base import BYTES_PER_BATCH, FileStream

log = logging.getLogger(__name__)


class FolderStream(FileStream):
    """A stream whose micro-batches are ``Folder.links`` rows for the input files that end in ``suffix``."""

    schema = make_schema(path=STRING, stem=STRING, size=LONG)
    suffix: ClassVar[str]

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        self._announce(input_dir, bytes_per_batch)
        # Each manifest file defines one micro-batch.
        query = super().start(escape_glob(self._ledger), interval, bytes_per_batch=1)
        if interval:
            threading.Thread(
                target=self._watch,
                args=(query, input_dir, interval, bytes_per_batch),
                daemon=True,
            ).start()
        return query

    @property
    def _ledger(self) -> str:
        return join_path(self.folder, "ledger")

    def _announce(self, input_dir: str, bytes_per_batch: int) -> None:
        with scratch_scope(self.spark):
            new_files = Folder(self.spark, input_dir, self.suffix).links()
            if has_manifest := exists(self.spark, self._ledger):
                seen_files = self.spark.read.schema(self.schema).parquet(
                    escape_glob(self._ledger)
                )
                new_files = materialize(
                    anti_join(new_files, seen_files, "stem"), "arrivals"
                )
            n_files, n_bytes = new_files.agg(count("*"), F.sum("size")).first()
            if n_files or not has_manifest:
                new_files.repartition(
                    math.ceil((n_bytes or 1) / bytes_per_batch)
                ).write.parquet(self._ledger, mode="append")

    def _watch(
        self, query: StreamingQuery, input_dir: str, interval: str, bytes_per_batch: int
    ) -> None:
        """Poll ``input_dir`` while the query runs. Stop the query on failure, since it would receive no new files."""
        try:
            interval_expr = (
                unix_millis(timestamp_millis(lit(0)) + lit(interval).cast("interval"))
                / 1000
            )
            poll_seconds = max(self.spark.range(1).select(interval_expr).first()[0], 1)
            while not query.awaitTermination(poll_seconds):
                self._announce(input_dir, bytes_per_batch)
        except Exception:
            log.exception("no longer following %s", input_dir)
            query.stop()
