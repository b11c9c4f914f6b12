"""Store unpacked genomes once and join them with many region tables without shuffling contigs.

Contigs and regions are co-bucketed by ``genome_id``, so each task joins one bucket from each side. Input files are
assigned to tasks by the same hash used for bucketing, so ingestion only shuffles file names.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commensa.operators.markers import cut_regions, regions_by_genome
from commensa.sources.commits import CommitFolder
from commensa.sources.files import Folder
from commensa.sources.genomes import GENOME_SUFFIX, deduplicate_contigs, unpack_genomes
from commensa.sources.paths import (
    join_path,
    qualify_path,
    read_text,
    require_path_absent,
    write_text,
)

_KEY_COLUMN = "genome_id"
_LAYOUT_FILE = "layout.json"


class GenomeStore:
    """Bucketed storage for the contigs of a genome collection and any number of named region tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = qualify_path(spark, path)

    @classmethod
    def create(
        cls, spark: SparkSession, genome_folder: str, path: str
    ) -> "GenomeStore":
        """Unpack a folder's ``<genome_id>.fna.gz`` files into a new store, skipping corrupt files."""
        require_path_absent(spark, path)
        store = cls(spark, path)
        genomes = Folder(spark, genome_folder, GENOME_SUFFIX)
        store._write(
            "contigs",
            deduplicate_contigs(unpack_genomes(genomes.read())),
            genomes.n_tasks,
        )
        return store

    def exists(self) -> bool:
        """Return whether the store has a committed contigs table."""
        return bool(self._folder("contigs").commits())

    def contigs(self) -> DataFrame:
        """Read the stored ``deduplicate_contigs`` output. Joins and aggregations by genome do not shuffle it."""
        return self._read("contigs")

    def put_regions(self, name: str, regions: DataFrame) -> None:
        """Write a region table, such as one predictor's output, replacing any existing table with the same ``name``."""
        n_buckets = self._layout("contigs")["n_buckets"]
        self._write(
            f"regions/{name}",
            regions_by_genome(regions.repartition(n_buckets, _KEY_COLUMN)),
            n_buckets,
        )

    def extract(self, name: str) -> DataFrame:
        """Apply ``cut_regions`` to a stored region table with no shuffle, sort or broadcast, regardless of size."""
        return cut_regions(
            self.contigs().join(
                self._read(f"regions/{name}").hint("shuffle_hash"), _KEY_COLUMN
            )
        )

    def _folder(self, table: str) -> CommitFolder:
        return CommitFolder(self._spark, join_path(self._path, table))

    def _layout(self, table: str) -> dict:
        if not (path := self._folder(table).latest(_LAYOUT_FILE)):
            raise FileNotFoundError(f"the genome store at {self._path} has no {table}")
        return json.loads(read_text(self._spark, path))

    def _write(self, table: str, df: DataFrame, n_buckets: int) -> None:
        with self._folder(table).commit() as commit_dir:
            location = join_path(commit_dir, "rows")
            layout = {"n_buckets": n_buckets, "schema": df.schema.jsonValue()}
            df.write.bucketBy(n_buckets, _KEY_COLUMN).saveAsTable(
                _catalog_name(location), "parquet", path=location
            )
            write_text(
                self._spark, join_path(commit_dir, _LAYOUT_FILE), json.dumps(layout)
            )

    def _read(self, table: str) -> DataFrame:
        """Read a table, registering it first if needed, since Spark only gets bucketing metadata from its catalog."""
        layout = self._layout(table)
        location = self._folder(table).latest("rows")
        schema_ddl = StructType.fromJson(layout["schema"]).toNullable().toDDL()
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(location)} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({_KEY_COLUMN}) INTO {layout['n_buckets']} BUCKETS LOCATION '{escaped_location}'"
        )
        return self._spark.table(_catalog_name(location))


def _catalog_name(location: str) -> str:
    return f"genome_store_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
