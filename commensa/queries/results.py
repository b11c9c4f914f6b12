"""Queries over the output files in a simulator's working directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commensa.learning.failure_risk import FailureModel, label_run_outcomes
from commensa.learning.holdout import area_under_roc, report_metrics, with_holdout_flag
from commensa.operators import exchanges, growth
from commensa.plans.merging import outstanding_work
from commensa.queries.inputs import load_archive_files, load_result_rows, work_files
from commensa.queries.modelling import TRADEOFF
from commensa.scratch import materialize, scratch_path
from commensa.sources.csv_blocks import unpack_csv_files
from commensa.sources.results import (
    parse_archive_table,
    get_readable_archives,
    unpack_archives,
)
from commensa.sources.tables import cohort_table, read_cohort_tables


def pending_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List samples missing a community, tradeoff sweep or growth results, as a dry run before resuming."""
    profiles, rates = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "tradeoff_rates"
    )
    manifests = work_files(spark, data_dir, "manifests", ".csv")
    return outstanding_work(
        profiles, manifests, rates, load_archive_files(spark, data_dir), "row_no"
    )


def merge_result_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metabolite annotations across archives and identify reactions with conflicting annotations."""
    return growth.annotation_variants(
        load_result_rows(spark, data_dir, "annotations", "path")
    )


def community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sample's community growth rate, growing taxa and fastest-growing taxon."""
    return growth.summarize_communities(
        load_result_rows(spark, data_dir, "growth_rates")
    )


def taxon_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank taxa by their typical growth rate at the selected tradeoff."""
    return growth.rank_taxa(load_result_rows(spark, data_dir, "growth_rates"), TRADEOFF)


def metabolite_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abundance-weighted production and consumption per sample and metabolite."""
    table_names = "exchanges", "annotations"
    blocks = materialize(
        unpack_archives(load_archive_files(spark, data_dir), table_names), "archives"
    )
    return exchanges.metabolite_totals(
        *(parse_archive_table(blocks, table_name) for table_name in table_names)
    )


def cross_feeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-sample cross-feeding flux from exporting to importing taxa, summed over the cohort."""
    return exchanges.cross_feeding_flows(load_result_rows(spark, data_dir, "exchanges"))


def medium_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which diet components the communities deplete or leave unused."""
    medium = cohort_table(spark, data_dir, "diet_medium")
    return exchanges.diet_uptake(load_result_rows(spark, data_dir, "exchanges"), medium)


def keystone_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank taxa by how much the cohort's cross-feeding network depends on them, directly and indirectly."""
    return exchanges.keystone_scores(load_result_rows(spark, data_dir, "exchanges"))


def growth_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model on 80% of the runs and predict the failure risk of every run."""
    successful_runs = get_readable_archives(
        unpack_archives(load_archive_files(spark, data_dir), tables=())
    )
    runs = label_run_outcomes(
        unpack_csv_files(work_files(spark, data_dir, "manifests", ".csv")),
        successful_runs,
    )
    runs = materialize(with_holdout_flag(runs, "sample_id"), "runs")
    model_path = scratch_path(spark, "failure-model")
    predictions = FailureModel.fit(runs.filter(~col("held_out")), model_path).predict(
        runs
    )
    report_metrics(
        spark,
        model_path,
        area_under_roc=area_under_roc(predictions.filter("held_out"), "failed"),
    )
    return predictions.select("sample_id", "held_out", "failed", "risk")
