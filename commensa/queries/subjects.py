"""Queries that join sample metadata: subjects, visits and phenotypes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commensa.learning.holdout import area_under_roc, report_metrics, with_holdout_flag
from commensa.learning.phenotype import PhenotypeModel
from commensa.operators import subjects
from commensa.operators.exchanges import reaction_totals
from commensa.operators.profiles import taxon_shares
from commensa.queries.inputs import load_archive_files, load_result_rows
from commensa.queries.modelling import TRADEOFF
from commensa.scaling.joins import semi_join
from commensa.scratch import materialize, scratch_path
from commensa.sources.results import parse_archive_table, unpack_archives
from commensa.sources.tables import cohort_table, read_cohort_tables

FLARE = "flare"


def subject_time_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report species gained and lost per subject and visit, and the overlap with the previous and first visits."""
    profiles, metadata = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "sample_metadata"
    )
    return subjects.time_course(
        materialize(taxon_shares(profiles, "species"), "shares"), metadata
    )


def compare_phenotype_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taxon growth and metabolite production between each phenotype group and healthy subjects."""
    table_names = "growth_rates", "exchanges"
    blocks = materialize(
        unpack_archives(load_archive_files(spark, data_dir), table_names), "archives"
    )
    rates, exchanges = (
        parse_archive_table(blocks, table_name) for table_name in table_names
    )
    features = subjects.sample_features(rates, reaction_totals(exchanges), TRADEOFF)
    return subjects.compare_groups(
        features, cohort_table(spark, data_dir, "sample_metadata")
    )


def predict_phenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on metabolite production from 80% of the subjects and predict flare risk for every sample."""
    totals = materialize(
        reaction_totals(load_result_rows(spark, data_dir, "exchanges")), "totals"
    )
    metadata = semi_join(
        cohort_table(spark, data_dir, "sample_metadata").dropna(subset="phenotype"),
        totals,
        "sample_id",
    )
    samples = with_holdout_flag(metadata, "subject_id").withColumn(
        "flare", col("phenotype") == FLARE
    )
    samples = materialize(samples.select("sample_id", "held_out", "flare"), "samples")

    model_path = scratch_path(spark, "phenotype-model")
    model = PhenotypeModel.fit(
        samples.filter(~col("held_out")), totals, "flare", model_path
    )
    predictions = materialize(model.predict(samples, totals), "predictions")
    report_metrics(
        spark,
        model_path,
        area_under_roc=area_under_roc(predictions.filter("held_out"), "flare"),
    )
    return predictions
