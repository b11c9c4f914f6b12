"""Streaming aggregations over incoming read counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from commensa.functions.dates import utc_date
from commensa.functions.numbers import sum_where
from commensa.operators.amplicons import annotate_counts
from commensa.operators.counts import (
    CONTROL_SAMPLES,
    has_positive_count,
    sum_reads_by,
    total_reads,
)
from commensa.operators.hits import select_best_hits
from commensa.scaling.joins import with_share
from commensa.scaling.tasks import content_digest
from commensa.schemas import (
    BINARY,
    COUNTS_SCHEMA,
    DATE,
    DELIVERED_COUNTS_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    make_schema,
)
from commensa.scratch import materialize
from commensa.sources.commits import CommitFolder, KeyedTable
from commensa.sources.paths import join_path
from commensa.sources.tables import concat_tables
from commensa.streaming.base import FileStream

LATE_AFTER_HOURS = 72

_ABUNDANCES_SCHEMA = make_schema(
    sample_id=STRING, genome_id=STRING, reads=LONG, abundance=DOUBLE
)
# Parquet predicate pushdown on the arrival time only works if it is stored as a plain number.
_SEEN_ROWS_SCHEMA = make_schema(arrival=LONG, digest=BINARY)
_SEEN_NAMES_SCHEMA = make_schema(day=DATE, kind=STRING, name=STRING)
_DAILY_YIELD_SCHEMA = make_schema(
    day=DATE,
    n_rows=LONG,
    n_samples=LONG,
    n_batches=LONG,
    reads=LONG,
    control_reads=LONG,
    n_late=LONG,
)


class SampleAbundanceStream(FileStream):
    """Tracks reads and relative abundance per sample and genome. New reads, however late, update the whole sample.

    The best ``hits`` are persisted on the first run so that all reads of an ASV map to the same genome. Resuming with
    different best hits raises an error because they would invalidate existing abundances. Use a new folder instead.
    """

    schema = COUNTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, hits: DataFrame):
        super().__init__(spark, folder)
        labels = CommitFolder(spark, join_path(folder, "labels"))
        best_hits = select_best_hits(hits).select("asv", "accession")
        if not labels.commits():
            with labels.commit() as commit_dir:
                best_hits.write.parquet(join_path(commit_dir, "best_hits"))
        elif content_digest(best_hits) != content_digest(
            labels.read("best_hits", best_hits.schema)
        ):
            raise ValueError(
                f"the best hits differ from those with which the stream in {folder} began"
            )
        self._best = labels.read("best_hits", best_hits.schema)
        self._table = KeyedTable(
            spark, join_path(folder, "abundances"), _ABUNDANCES_SCHEMA, "sample_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_positive_count())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.n_writes() > batch_id:
            return
        existing = self._table.read(batch_df).select(
            "sample_id", "genome_id", col("reads").alias("count")
        )
        reads = sum_reads_by(
            existing.unionByName(annotate_counts(batch_df, self._best).drop("asv")),
            "sample_id",
            "genome_id",
        )
        self._table.replace(with_share(reads, "sample_id", "reads", "abundance"))

    def result(self) -> DataFrame:
        return self._table.read()


class DailyYieldStream(FileStream):
    """Counts rows, samples, batches and reads per UTC sequencing date, deduplicating redelivered rows.

    Rows can arrive weeks late and must not be dropped, so no watermark could evict streaming deduplication state.
    Row hashes are persisted instead. A duplicate has the same ``loaded_at`` as its original, so each micro-batch
    is checked only against hashes with matching timestamps. New rows are added to the running totals.
    """

    schema = DELIVERED_COUNTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = KeyedTable(
            spark,
            join_path(folder, "seen_rows"),
            _SEEN_ROWS_SCHEMA,
            _SEEN_ROWS_SCHEMA.names,
        )
        self._names = KeyedTable(
            spark,
            join_path(folder, "seen_names"),
            _SEEN_NAMES_SCHEMA,
            _SEEN_NAMES_SCHEMA.names,
        )
        self._days = KeyedTable(
            spark, join_path(folder, "days"), _DAILY_YIELD_SCHEMA, "day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payload = struct(
            "sample_id",
            "asv",
            "count",
            "batch_id",
            unix_micros("sequenced_at").alias("sequenced"),
        )
        digest = unhex(md5(to_json(payload)))
        return stream_df.withColumns(
            {"arrival": unix_micros("loaded_at"), "digest": digest}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write each table before the tables it is derived from, so that a replay sees the same inputs.
        if self._rows.n_writes() > batch_id:
            return
        new_rows = materialize(self._rows.missing(batch_df.distinct()), "new-rows")
        dated_rows = new_rows.withColumn("day", utc_date("sequenced_at"))
        new_ids = self._names.missing(
            dated_rows.unpivot(
                "day", ["sample_id", "batch_id"], "kind", "name"
            ).distinct()
        )
        new_ids = materialize(new_ids.dropna(subset="name"), "new-names")
        if self._days.n_writes() <= batch_id:
            self._days.replace(
                _merge_daily_totals(self._days.read(dated_rows), dated_rows, new_ids)
            )
        if self._names.n_writes() <= batch_id:
            self._names.replace(new_ids)
        self._rows.replace(new_rows)

    def result(self) -> DataFrame:
        return self._days.read()


def _merge_daily_totals(
    existing_totals: DataFrame, new_rows: DataFrame, new_ids: DataFrame
) -> DataFrame:
    delay_micros = col("arrival") - unix_micros("sequenced_at")
    row_totals = new_rows.groupBy("day").agg(
        count("*").alias("n_rows"),
        total_reads(),
        sum_where(
            has_positive_count() & col("sample_id").isin(*CONTROL_SAMPLES), "count"
        ).alias("control_reads"),
        count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias("n_late"),
    )
    id_counts = new_ids.groupBy("day").agg(
        count_if(col("kind") == "sample_id").alias("n_samples"),
        count_if(col("kind") == "batch_id").alias("n_batches"),
    )
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in _DAILY_YIELD_SCHEMA.names[1:]
    )
    return (
        concat_tables([existing_totals, row_totals, id_counts])
        .groupBy("day")
        .agg(*sum_exprs)
    )
