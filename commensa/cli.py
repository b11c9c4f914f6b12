"""Run one job on files. A table is read as Parquet or as a bundle if its path ends so, and otherwise as CSV or TSV."""

import argparse
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commensa import schemas
from commensa.operators.hits import MAX_TARGETS
from commensa.operators.markers import assign_marker_headers
from commensa.operators.simulation import Execution
from commensa.operators.tradeoffs import growth_distribution
from commensa.plans import (
    annotation,
    catalogs,
    counts,
    coverage,
    marker_database,
    merging,
    modelling,
    regions,
)
from commensa.plans.genome_store import GenomeStore
from commensa.plans.workflow import Inputs, run_workflow
from commensa.schemas import DOUBLE, RANKS, STRING, make_schema
from commensa.scratch import scratch_scope
from commensa.session import build_session
from commensa.sources.bundles import BUNDLE_SUFFIX
from commensa.sources.commits import CommitFolder
from commensa.sources.delimited import read_table, write_table
from commensa.sources.fasta import read_fasta, write_fasta
from commensa.sources.hits import read_hits
from commensa.sources.paths import join_path
from commensa.streaming.hits import HitFileStream

_EXECUTION_OPTIONS = {
    "max_attempts": (int, "calls per sample before it counts as failed"),
    "time_limit": (float, "seconds after which a call is ended"),
    "function_version": (
        str,
        "a label that stands for the function's code when finished samples are reused",
    ),
    "samples_per_task": (int, "the most samples that one task gets"),
    "samples_per_commit": (int, "a task saves its results after so many calls"),
    "seconds_per_commit": (float, "a task saves its results after so many seconds"),
}


def store_genomes(spark: SparkSession, args: Namespace) -> None:
    """Unpack a folder of genomes once, into a store that the commands on regions take in its place."""
    GenomeStore.create(spark, args.genomes, args.out)


def extract_regions(spark: SparkSession, args: Namespace) -> None:
    """Add a named table of regions to a store of genomes, and write their sequences as FASTA."""
    store = GenomeStore(spark, args.genomes)
    store.put_regions(args.name, _table(spark, args.regions, schemas.REGIONS_SCHEMA))
    write_fasta(assign_marker_headers(store.extract(args.name)), args.out)


def learn_genes(spark: SparkSession, args: Namespace) -> None:
    """Learn a model of the 16S gene from genomes whose regions are known."""
    known = _table(spark, args.regions, schemas.REGIONS_SCHEMA)
    regions.train_gene_finder(
        regions.read_contigs(spark, args.genomes), known, args.out
    )


def find_genes(spark: SparkSession, args: Namespace) -> None:
    """Write the regions of the 16S genes that a learnt model finds in genomes."""
    regions.find_genes(regions.read_contigs(spark, args.genomes), args.model, args.out)


def find_amplicons(spark: SparkSession, args: Namespace) -> None:
    """Write the regions that lie between two primer sites in genomes."""
    regions.find_amplicons(
        regions.read_contigs(spark, args.genomes),
        args.left,
        args.right,
        *args.length,
        args.out,
    )


def format_markers(spark: SparkSession, args: Namespace) -> None:
    """Build or extend a marker database from a folder of genomes and their rRNA regions."""
    table = _table(spark, args.regions, schemas.REGIONS_SCHEMA)
    marker_database.format_marker_database(args.genomes, table, args.out, args.name)


def melt_counts(spark: SparkSession, args: Namespace) -> None:
    """Turn ASV-by-sample matrices into a long counts table."""
    counts.melt_count_matrices(spark, args.matrices, args.out)


def screen_counts(spark: SparkSession, args: Namespace) -> None:
    """Set aside the samples whose abundances would be undefined."""
    counts.screen_counts(
        _read_counts(spark, args), read_fasta(spark, args.asv_fasta), args.out
    )


def remove_chimeras(spark: SparkSession, args: Namespace) -> None:
    """Remove the ASVs from the counts that are spliced from two ASVs with good hits."""
    sequences = read_fasta(spark, args.asv_fasta)
    hits = read_hits(spark, args.hits)
    counts.remove_chimeras(_read_counts(spark, args), sequences, hits, args.out)


def follow_hits(spark: SparkSession, args: Namespace) -> None:
    """Take in an aligner's new hit files, then export each ASV's best hit so far and the lines that are no hit."""
    stream = HitFileStream(spark, args.out)
    stream.catch_up(args.hits)
    with CommitFolder(spark, join_path(args.out, "reports")).commit() as folder:
        write_table(stream.result(), join_path(folder, "best_hits"), sep="\t")
        write_table(stream.quarantine(), join_path(folder, "quarantine"))


def annotate(spark: SparkSession, args: Namespace) -> None:
    """Search ASVs against a marker database and turn their counts into abundances of genomes."""
    inputs = args.batch_id, args.asv_fasta, _read_counts(spark, args), args.database
    options = {"with_gaps": args.with_gaps, "alignments": args.alignments}
    annotation.annotate_amplicons(*inputs, args.out, args.max_targets, **options)


def annotate_hits(spark: SparkSession, args: Namespace) -> None:
    """Turn counts into abundances of genomes with the hits of another aligner."""
    annotation.annotate_from_hits(
        args.batch_id, _read_counts(spark, args), read_hits(spark, args.hits), args.out
    )


def map_taxa(spark: SparkSession, args: Namespace) -> None:
    """Replace genome ids by the genus and species names of the models."""
    abundances = _table(
        spark, args.abundances, make_schema(sample_id=STRING, abundance=DOUBLE)
    )
    annotation.export_profiles(
        abundances, _table(spark, args.key, schemas.TAXONOMY_KEY_SCHEMA), args.out
    )


def check_coverage(spark: SparkSession, args: Namespace) -> None:
    """Clean abundances for modelling and report the taxa without a model."""
    catalog = _catalog(spark, args, modelling.bundled_taxa)
    rules = _overrides(spark, args)
    coverage.check_model_coverage(
        _read_abundances(spark, args), catalog, args.out, args.rank, rules
    )


def tradeoff(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a growth function for every sample at every tradeoff."""
    run = _run_stage(spark, args)
    write_table(
        growth_distribution(run.tables["rates"]), join_path(run.folder, "distribution")
    )


def grow(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a growth function for every sample at one tradeoff."""
    _run_stage(spark, args, tradeoff=args.tradeoff, archives=args.archives)


def workflow(spark: SparkSession, args: Namespace) -> None:
    """Run all six stages, from genomes and reads to growth results, passing over those that are up to date."""
    known = _table(spark, args.regions, schemas.REGIONS_SCHEMA)
    key = _table(spark, args.key, schemas.TAXONOMY_KEY_SCHEMA)
    tables = _read_counts(spark, args), key, _overrides(spark, args)
    inputs = Inputs(
        args.genomes, known, args.asv_fasta, *tables, args.models, args.medium
    )
    run_workflow(
        inputs,
        args.growth_function,
        args.out,
        _build_settings(args),
        args.tradeoff,
        args.with_gaps,
    )


def merge_results(spark: SparkSession, args: Namespace) -> None:
    """Merge the result archives of all listed samples, failing if one is missing."""
    samples = _table(spark, args.samples, make_schema(sample_id=STRING))
    merging.merge_growth_results(args.archives, samples, args.out, args.ignore_samples)


def merge_tradeoffs(spark: SparkSession, args: Namespace) -> None:
    """Merge and summarise the tradeoff files of all listed samples, failing if one is missing."""
    samples = _table(spark, args.samples, make_schema(sample_id=STRING))
    merging.merge_tradeoff_files(args.tradeoffs, samples, args.out, args.ignore_samples)


def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Report the models that differ between the catalogs in a folder of bundles."""
    catalogs.read_model_bundles(spark, [args.bundles], args.out)


def merge_partial(spark: SparkSession, args: Namespace) -> None:
    """Merge whichever result archives are readable."""
    merging.merge_partial_results(spark, args.archives, args.out)


def merge_manifests(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of per-sample CSV files by column name."""
    merging.merge_sample_manifests(spark, args.manifests, args.out)


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query, named like counts.sample_diversity, on a folder of Parquet tables."""
    write_table(
        pkgutil.resolve_name(f"commensa.queries.{args.name}")(spark, args.data),
        args.out,
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described by its function."""
    parser = argparse.ArgumentParser(prog="commensa", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name in (*required, "out"):
            sub.add_argument(f"--{name}", required=True)
        if "models" in required:
            sub.add_argument("--rank", choices=RANKS, default="species")
        sub.set_defaults(job=job)
        return sub

    command(store_genomes, "genomes")
    command(extract_regions, "genomes", "regions", "name")
    command(learn_genes, "genomes", "regions")
    command(find_genes, "genomes", "model")
    by_primers = command(find_amplicons, "genomes", "left", "right")
    by_primers.add_argument(
        "--length", required=True, nargs=2, type=int, metavar=("MIN", "MAX")
    )
    command(format_markers, "genomes", "regions", "name")
    command(melt_counts, "matrices")
    command(screen_counts, "counts", "asv-fasta")
    command(remove_chimeras, "counts", "asv-fasta", "hits")
    command(follow_hits, "hits")
    search = command(annotate, "batch-id", "counts", "asv-fasta", "database")
    search.add_argument(
        "--max-targets",
        type=int,
        default=MAX_TARGETS,
        help="the most hits written per ASV",
    )
    search.add_argument(
        "--alignments",
        help="folder in which batches share their searches, so that none is repeated",
    )
    command(annotate_hits, "batch-id", "counts", "hits")
    command(map_taxa, "abundances", "key")
    whole = command(
        workflow, "genomes", "regions", "asv-fasta", "counts", "key", "models", "medium"
    )
    for sub in (whole, search):
        sub.add_argument(
            "--with-gaps",
            action="store_true",
            help="allow insertions and deletions in the search",
        )
    for sub in (whole, command(check_coverage, "abundances", "models")):
        sub.add_argument("--overrides", help="CSV of renames from A to B")
    stages = [
        *(command(job, "abundances", "models", "medium") for job in (tradeoff, grow)),
        whole,
    ]
    for stage in stages:
        stage.add_argument(
            "--growth-function",
            required=True,
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
        )
        stage.add_argument(
            "--cutoff",
            required=True,
            type=float,
            help="the share that a member must exceed",
        )
        stage.add_argument(
            "--sample-limit", type=int, help="use only the first samples of the file"
        )
        stage.add_argument("--reuse-communities", action="store_true")
        stage.add_argument("--solver", help="short for --option solver=SOLVER")
        stage.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="passed to the function",
        )
        for name, (kind, meaning) in _EXECUTION_OPTIONS.items():
            stage.add_argument(
                f"--{name.replace('_', '-')}",
                type=kind,
                default=getattr(Execution, name),
                help=meaning,
            )
    for stage in stages[1:]:
        stage.add_argument("--tradeoff", required=True, type=float)
    stages[1].add_argument(
        "--archives", help="folder of result archives whose samples are finished"
    )
    merges = command(merge_results, "archives", "samples"), command(
        merge_tradeoffs, "tradeoffs", "samples"
    )
    for sub in (*stages, *merges):
        sub.add_argument("--ignore-samples", nargs="+", default=[], metavar="SAMPLE_ID")
    command(merge_partial, "archives")
    command(merge_manifests, "manifests")
    command(compare_models, "bundles")
    command(query, "name", "data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("commensa").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"commensa {args.command}")
    with scratch_scope(spark):
        args.job(spark, args)


def _table(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        spark.read.parquet(path)
        if is_parquet
        else read_table(spark, path, schema, **options)
    )


def _read_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    return _table(spark, args.counts, schemas.COUNTS_SCHEMA)


def _read_abundances(spark: SparkSession, args: Namespace, **options) -> DataFrame:
    return _table(
        spark, args.abundances, schemas.abundance_schema(args.rank), **options
    )


def _overrides(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        _table(
            spark, args.overrides, schemas.OVERRIDES_SCHEMA, line_number="rule_order"
        )
        if args.overrides
        else None
    )


def _catalog(
    spark: SparkSession,
    args: Namespace,
    from_bundle: Callable = modelling.bundled_catalog,
) -> DataFrame:
    if args.models.endswith(BUNDLE_SUFFIX):
        return from_bundle(spark, args.models)
    return _table(spark, args.models, make_schema(id=STRING, **{args.rank: STRING}))


def _read_medium(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.medium.endswith(BUNDLE_SUFFIX):
        return modelling.bundled_diet(spark, args.medium)
    return _table(spark, args.medium, schemas.MEDIUM_SCHEMA)


def _build_settings(
    args: Namespace, order_column: str | None = None
) -> modelling.Settings:
    passed_on = dict(option.partition("=")[::2] for option in args.option)
    return modelling.Settings(
        args.cutoff,
        args.rank,
        args.ignore_samples,
        args.sample_limit,
        order_column,
        args.reuse_communities,
        options=passed_on | ({"solver": args.solver} if args.solver else {}),
        **{name: getattr(args, name) for name in _EXECUTION_OPTIONS},
    )


def _run_stage(spark: SparkSession, args: Namespace, **options) -> modelling.StageRun:
    abundances = _read_abundances(
        spark, args, line_number=None if args.sample_limit is None else "row_no"
    )
    settings = _build_settings(
        args, "row_no" if "row_no" in abundances.columns else None
    )
    cohort = modelling.Cohort(
        abundances, _catalog(spark, args), _read_medium(spark, args)
    )
    return modelling.run_stage(
        args.command, cohort, args.growth_function, args.out, settings, **options
    )
