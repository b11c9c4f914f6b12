"""Streams that track the best hits in incoming sequence search output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, substring_index
from pyspark.sql.types import DataType

from commensa.functions.numbers import is_finite
from commensa.operators.hits import top_hits
from commensa.schemas import DOUBLE, HITS_SCHEMA, LONG, STRING, make_schema
from commensa.scratch import materialize
from commensa.sources.commits import CommitFolder, KeyedTable
from commensa.sources.hits import HIT_SUFFIX, check_hit_lines
from commensa.sources.paths import join_path
from commensa.sources.ranges import read_lines
from commensa.streaming.base import FileStream
from commensa.streaming.folders import FolderStream

_QUARANTINE_SCHEMA = make_schema(file=STRING, line_no=LONG, reason=STRING, value=STRING)


class _TopHits(KeyedTable):
    """Stores one row per ASV and genome tied for the top bitscore. A higher score replaces all rows for that ASV.

    ``detail_columns`` take their values from each genome's first top hit, sorted by those columns in the given order.
    """

    def __init__(self, spark: SparkSession, folder: str, **detail_columns: DataType):
        schema = make_schema(
            asv=STRING, bitscore=DOUBLE, accession=STRING, **detail_columns, n_top=LONG
        )
        super().__init__(spark, join_path(folder, "ties"), schema, "asv")
        self._details = list(detail_columns)

    def add(self, hits: DataFrame) -> None:
        new_hits = hits.withColumn("n_top", lit(1)).select(self._schema.names)
        tied_hits = top_hits(self.read(new_hits).unionByName(new_hits)).groupBy(
            "asv", "bitscore", "accession"
        )
        self.replace(
            tied_hits.agg(*self._first_and_count()).select(
                "asv", "bitscore", "first.*", "n_top"
            )
        )

    def winners(self) -> DataFrame:
        best_hits = (
            self.read()
            .groupBy("asv", "bitscore")
            .agg(*self._first_and_count(), count("*").alias("n_genomes"))
        )
        return best_hits.select("asv", "bitscore", "first.*", "n_top", "n_genomes")

    def _first_and_count(self) -> list[Column]:
        return [
            F.min(struct("accession", *self._details)).alias("first"),
            F.sum("n_top").alias("n_top"),
        ]


class BestHitStream(FileStream):
    """Tracks each ASV's current best hit and tie counts from Parquet shards of hits."""

    schema = HITS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._top = _TopHits(spark, folder, hit_order=LONG, pident=DOUBLE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_finite("bitscore")).select(
            "asv", "bitscore", "accession", "hit_order", "pident"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._top.n_writes() <= batch_id:
            self._top.add(batch_df)

    def result(self) -> DataFrame:
        return self._top.winners().select(
            "asv", "accession", "hit_order", "bitscore", "pident", "n_top", "n_genomes"
        )


class HitFileStream(FolderStream):
    """Tracks each ASV's best hit and tie counts from aligner ``*.tsv`` files. Large files are split across tasks.

    Ties are broken by lowest accession, then file name, then line number, so results do not depend on arrival order.
    """

    suffix = HIT_SUFFIX

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._top = _TopHits(
            spark, folder, file=STRING, line_no=LONG, title=STRING, pident=DOUBLE
        )
        self._set_aside = CommitFolder(spark, join_path(folder, "quarantine"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._top.n_writes() > batch_id:
            return
        lines = check_hit_lines(read_lines(materialize(batch_df, "files")))
        lines = lines.withColumn("file", substring_index("path", "/", -1))
        if len(self._set_aside.commits()) <= batch_id:
            with self._set_aside.commit() as commit_dir:
                lines.dropna(subset="reason").select(
                    _QUARANTINE_SCHEMA.names
                ).write.parquet(join_path(commit_dir, "lines"))
        self._top.add(lines.filter(col("reason").isNull()))

    def quarantine(self) -> DataFrame:
        """Return ``(file, line_no, reason, value)`` for non-blank lines that are not valid hits."""
        return self._set_aside.read("lines", _QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        hit_columns = (
            "asv",
            "accession",
            "title",
            "pident",
            "bitscore",
            "file",
            "line_no",
        )
        return self._top.winners().select(*hit_columns, "n_top", "n_genomes")
