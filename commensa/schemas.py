"""Declared layouts of the cohort's tables, and the checks that jobs run on their inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

RANKS = ("species", "genus")


def make_schema(**columns: DataType) -> StructType:
    """A schema of nullable columns, built without a running session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNTS_SCHEMA = make_schema(sample_id=STRING, asv=STRING, count=LONG)
DELIVERED_COUNTS_SCHEMA = make_schema(
    sample_id=STRING,
    asv=STRING,
    count=LONG,
    batch_id=STRING,
    sequenced_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
)
# The eleven columns of a hit file, in their order.
HIT_LINES_SCHEMA = make_schema(
    asv=STRING,
    taxid=STRING,
    accession=STRING,
    title=STRING,
    query_length=INT,
    align_length=INT,
    nident=INT,
    pident=DOUBLE,
    bitscore=DOUBLE,
    evalue=DOUBLE,
    score=INT,
)
HITS_SCHEMA = StructType([StructField("hit_order", LONG), *HIT_LINES_SCHEMA])
REGIONS_SCHEMA = make_schema(
    genome_id=STRING,
    seq_id=STRING,
    start_pos=INT,
    end_pos=INT,
    strand=STRING,
    product=STRING,
)
TAXONOMY_KEY_SCHEMA = make_schema(
    id=STRING, genus=STRING, species=STRING, strain=STRING
)
PROFILES_SCHEMA = make_schema(
    row_no=LONG, sample_id=STRING, abundance=DOUBLE, genus=STRING, species=STRING
)
CATALOG_SCHEMA = make_schema(id=STRING, genus=STRING, species=STRING)
OVERRIDES_SCHEMA = make_schema(A=STRING, B=STRING)
MEDIUM_SCHEMA = make_schema(reaction=STRING, flux=DOUBLE)
MANIFESTS_SCHEMA = make_schema(
    sample_id=STRING,
    file=STRING,
    n_reactions=LONG,
    n_metabolites=LONG,
    solver=STRING,
    tolerance=DOUBLE,
)
GROWTH_RATES_SCHEMA = make_schema(
    sample_id=STRING,
    taxon=STRING,
    tradeoff=DOUBLE,
    abundance=DOUBLE,
    growth_rate=DOUBLE,
)
ATTEMPT_RATES_SCHEMA = StructType([*GROWTH_RATES_SCHEMA, StructField("attempt", INT)])
EXCHANGES_SCHEMA = make_schema(
    sample_id=STRING,
    taxon=STRING,
    tradeoff=DOUBLE,
    abundance=DOUBLE,
    reaction=STRING,
    flux=DOUBLE,
)
ANNOTATIONS_SCHEMA = make_schema(reaction=STRING, metabolite=STRING, description=STRING)
PACKED_FILES_SCHEMA = make_schema(
    file_path=STRING, modified_at=TIMESTAMP, content=BINARY
)

STRING_ARRAY = ArrayType(STRING)


class MissingColumnError(ValueError):
    """An input lacks a column that the job needs."""


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the input"
) -> DataFrame:
    """Return ``df``, or fail before any work starts, naming the columns that it lacks."""
    present = df.columns
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnError(f"missing column {', '.join(missing)} in {table}")
    return df


def require_rank(rank: str) -> str:
    """Return ``rank`` if models exist at it."""
    if rank not in RANKS:
        raise ValueError(f"rank must be one of {', '.join(RANKS)}, not {rank!r}")
    return rank


def abundance_schema(rank: str) -> StructType:
    """The columns that a long table of abundances needs at ``rank``."""
    return make_schema(
        sample_id=STRING, **{require_rank(rank): STRING}, abundance=DOUBLE
    )


def require_abundances(abundances: DataFrame, rank: str) -> DataFrame:
    """Return ``abundances`` if it is a long table of sample, taxon at ``rank`` and abundance."""
    return require_columns(
        abundances, ["sample_id", require_rank(rank), "abundance"], "the abundances"
    )
