"""Tests for model persistence, degenerate training data, target leakage and prediction invariance."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from commensa.learning.community_types import find_community_types
from commensa.learning.compositions import Compositions
from commensa.learning.failure_risk import FailureModel
from commensa.learning.gene_finder import GeneFinder
from commensa.learning.genus_classifier import GenusClassifier
from commensa.learning.growth_surrogate import (
    GrowthSurrogate,
    build_rate_examples,
    root_mean_squared_error,
)
from commensa.learning.holdout import area_under_roc
from commensa.learning.ordination import ordinate
from commensa.learning.phenotype import PhenotypeModel
from commensa.schemas import GROWTH_RATES_SCHEMA
from tests.support import dna
from tests.support.compare import assert_same_rows, create_df, to_tuples

SHARES_SCHEMA = "sample_id string, taxon string, share double"
RUNS_SCHEMA = "n_reactions long, n_metabolites long, solver string, failed boolean"


def test_saved_gene_finder_locates_unseen_genes_on_both_strands(spark, tmp_path):
    rng = random.Random(13)
    conserved = dna.random_bases(rng, 40)
    genes = [
        dna.random_bases(rng, 60) + conserved + dna.random_bases(rng, 400)
        for _ in range(13)
    ]
    genome = (
        dna.random_bases(rng, 100)
        + genes[0]
        + genes[1]
        + dna.other_strand(genes[2])
        + dna.random_bases(rng, 5000)
    )
    GeneFinder.fit(create_df(spark, "sequence string", zip(genes[3:])), str(tmp_path))

    contigs_df = create_df(
        spark,
        "genome_id string, seq_id string, sequence string",
        [("G", "c", genome), ("G", "bare", "")],
    )
    predictions_df = GeneFinder.load(spark, str(tmp_path)).predict(contigs_df)

    expected = [(101, 600, "+"), (601, 1100, "+"), (1101, 1600, "-")]
    assert_same_rows(predictions_df.select("start_pos", "end_pos", "strand"), expected)


def test_gene_finder_detects_rare_short_lineage_among_over_50000_more_frequent_kmers(
    spark, tmp_path
):
    rng = random.Random(18)
    common_genes = [dna.random_bases(rng, 1000) for _ in range(60)]
    rare_gene = dna.random_bases(rng, 700)
    genes = [*common_genes, *(gene + "A" for gene in common_genes), rare_gene]
    finder = GeneFinder.fit(
        create_df(spark, "sequence string", zip(genes)), str(tmp_path)
    )
    genome = (
        dna.random_bases(rng, 300)
        + dna.with_substitutions(rng, rare_gene, 5)
        + dna.random_bases(rng, 300)
    )
    contigs_df = create_df(
        spark, "genome_id string, seq_id string, sequence string", [("G", "c", genome)]
    )

    assert finder.words.filter("support > 1 AND strand = '+'").count() > 50_000
    for broadcast_rows in (0, 10**6):
        assert to_tuples(
            finder.predict(contigs_df, broadcast_rows).select("start_pos", "end_pos")
        ) == [(301, 1000)]


def test_kmers_shared_by_many_genera_contribute_to_classification(spark, tmp_path):
    rng = random.Random(19)
    shared_sequence = dna.random_bases(rng, 80)
    genes = [(f"Kin {n:02}", shared_sequence) for n in range(15)] + [
        ("Commonest", dna.random_bases(rng, 80))
    ] * 3
    classifier = GenusClassifier.fit(
        create_df(spark, "genus string, sequence string", genes), str(tmp_path)
    )

    prediction = classifier.predict(
        create_df(spark, "seq_id string, sequence string", [("x", shared_sequence)])
    ).first()

    assert (prediction.genus, prediction.confidence) == (
        "Kin 00",
        pytest.approx(65 / 15 / 70, rel=1e-3),
    )


def test_saved_classifier_ignores_case_and_strand(spark, tmp_path):
    rng = random.Random(14)
    alpha = dna.random_bases(rng, 300)
    beta = dna.with_substitutions(rng, alpha, 30)
    genes = [("Alpha", alpha), ("Alpha", alpha), ("Beta", beta)]
    GenusClassifier.fit(
        create_df(spark, "genus string, sequence string", genes), str(tmp_path)
    )
    read = dna.with_substitutions(rng, beta[50:250], 3)
    reads = {
        "plain": read,
        "turned": dna.other_strand(read).lower(),
        "foreign": "N" * 50,
        "short": read[:49],
    }

    classifier = GenusClassifier.load(spark, str(tmp_path))
    predictions_df = classifier.predict(
        create_df(spark, "seq_id string, sequence string", reads.items())
    )

    calls = {asv: call for asv, *call in to_tuples(predictions_df)}
    read_kmers, alpha_kmers, beta_kmers = (
        {kmer for _, kmer in dna.words(bases, 16)} for bases in (read, alpha, beta)
    )
    votes = (
        len(read_kmers & beta_kmers) - len(read_kmers & beta_kmers & alpha_kmers) / 2
    )
    confidence = votes / (len(read_kmers & (alpha_kmers | beta_kmers)) + 5)
    assert calls["plain"] == calls["turned"] == ["Beta", pytest.approx(confidence)]
    assert calls["foreign"] == ["Alpha", 0.0] and "short" not in calls


def test_growth_surrogate_has_no_target_leakage(spark, tmp_path):
    rng = random.Random(15)
    members = [(f"S{i}", taxon, rng.random()) for i in range(30) for taxon in "abc"]
    rate_factors = {"a": 3, "b": 1, "c": 1}
    rows = [
        (sample_id, taxon, t, share, t * share * rate_factors[taxon])
        for sample_id, taxon, share in members
        for t in (0.2, 0.9)
    ]
    model = GrowthSurrogate.fit(
        build_rate_examples(create_df(spark, GROWTH_RATES_SCHEMA, rows[12:])),
        str(tmp_path),
    )
    holdout_df = create_df(
        spark, GROWTH_RATES_SCHEMA, [*rows[:12], ("S0", "new", 0.5, 0.1, 0.07)]
    )

    with_rates_df, without_rates_df = (
        model.predict(build_rate_examples(df))
        for df in (holdout_df, holdout_df.withColumn("growth_rate", lit(0.0)))
    )

    assert root_mean_squared_error(with_rates_df) < 0.1
    assert_same_rows(with_rates_df.drop("log_rate"), without_rates_df.drop("log_rate"))


def test_saved_failure_model_assigns_higher_risk_to_large_communities(spark, tmp_path):
    rng = random.Random(16)
    runs_df = create_df(
        spark,
        RUNS_SCHEMA,
        [
            (n, None, rng.choice(["a", None]), rng.random() < n / 400)
            for n in range(400)
        ],
    )
    FailureModel.fit(runs_df, str(tmp_path))

    model = FailureModel.load(spark, str(tmp_path))

    assert area_under_roc(model.predict(runs_df), "failed") > 0.75
    assert (
        0
        < model.predict(create_df(spark, RUNS_SCHEMA, [(None, -1, "unseen", False)]))
        .first()
        .risk
        < 1
    )


def test_high_cardinality_solver_effects_generalize_to_holdout_runs(spark, tmp_path):
    rng = random.Random(20)
    rows = [(rng.randrange(900), 5, f"solver {n % 80}") for n in range(2400)]
    rows = [
        (*row, rng.random() < row[0] / 4000 + 0.7 * (n % 2))
        for n, row in enumerate(rows)
    ]
    train_df = create_df(spark, RUNS_SCHEMA, rows[400:])
    holdout_df = create_df(spark, RUNS_SCHEMA, rows[:400])

    model = FailureModel.fit(train_df, str(tmp_path))

    size_only_auc = area_under_roc(
        holdout_df.withColumn("risk", col("n_reactions").cast("double")), "failed"
    )
    assert area_under_roc(model.predict(holdout_df), "failed") > max(
        0.83, size_only_auc
    )
    assert all(
        (effect > 0) == int(solver[-1]) % 2
        for solver, effect in to_tuples(model.effects)
    )


def test_saved_phenotype_model_ranks_holdout_samples(spark, tmp_path):
    rng = random.Random(21)
    samples = [(f"S{n}", n % 3 == 0) for n in range(300)]
    production_rows = [
        (s, f"r{r}", rng.expovariate(0.2 if flare and r < 4 else 1))
        for s, flare in samples
        for r in range(20)
    ]
    totals_df = create_df(
        spark,
        "sample_id string, reaction string, production double",
        [*production_rows, ("odd", "r0", float("nan"))],
    )
    labels_df = create_df(
        spark, "sample_id string, flare boolean", [*samples, ("odd", False)]
    )
    PhenotypeModel.fit(
        labels_df.filter("sample_id < 'S25'"), totals_df, "flare", str(tmp_path)
    )

    predictions_df = PhenotypeModel.load(spark, str(tmp_path)).predict(
        labels_df.filter("sample_id >= 'S25'"), totals_df
    )

    assert area_under_roc(predictions_df, "flare") > 0.95
    assert 0 < predictions_df.filter("sample_id = 'odd'").first().risk < 0.1


@pytest.mark.parametrize("failed", [False, True])
def test_failure_model_handles_single_class_training_data(spark, tmp_path, failed):
    runs_df = create_df(
        spark, RUNS_SCHEMA, [(10, 5, "a", failed), (20, 9, "a", failed)]
    )
    predictions_df = FailureModel.fit(runs_df, str(tmp_path)).predict(runs_df)
    assert to_tuples(predictions_df.select("risk")) == [(float(failed),)] * 2
    assert area_under_roc(predictions_df, "failed") is None


@pytest.mark.parametrize("n_different", [1, 3, 4])
def test_community_types_separate_rare_vectors_from_many_duplicates(spark, n_different):
    rows = [(f"S{i}", str(i) if i < n_different else "0", 1.0) for i in range(400)]
    assignments = to_tuples(
        find_community_types(
            Compositions.of(create_df(spark, SHARES_SCHEMA, rows))
        ).samples
    )
    assert len({row[2] for row in assignments}) == n_different
    assert max(row[3] for row in assignments) < 1e-6


def test_zero_variance_components_have_zero_scores(spark):
    rows = [(f"S{i}", taxon, 0.5) for i in range(6) for taxon in ("ab", "cd")[i % 2]]
    scores = to_tuples(
        ordinate(Compositions.of(create_df(spark, SHARES_SCHEMA, rows))).scores
    )
    assert all(
        abs(pc1) == pytest.approx(norm) == 0.5**0.5 and pc2 == pc3 == 0
        for _, norm, pc1, pc2, pc3 in scores
    )


def test_join_fallback_above_max_taxa_gives_same_community_types_and_ordination(spark):
    rng = np.random.default_rng(22)
    shares = np.concatenate(
        [
            rng.dirichlet(0.2 + 40 * np.eye(6)[cluster], 8 + 4 * cluster)
            for cluster in range(3)
        ]
    )
    shares_df = create_df(
        spark,
        SHARES_SCHEMA,
        [
            (f"S{i:02}", str(taxon), share)
            for (i, taxon), share in np.ndenumerate(shares)
        ],
    )
    narrow = Compositions.of(shares_df)
    wide = Compositions.of(shares_df, max_taxa=5)

    def to_abs_array(df):
        return np.abs([row[1:] for row in sorted(to_tuples(df.drop("community_type")))])

    assert to_abs_array(find_community_types(wide, 3, 3).samples) == pytest.approx(
        to_abs_array(find_community_types(narrow, 3).samples)
    )
    assert to_abs_array(ordinate(wide).scores) == pytest.approx(
        to_abs_array(ordinate(narrow).scores), abs=1e-6
    )


def test_contig_kmers_are_shuffled_without_genome_id(spark, tmp_path, capsys):
    rng = random.Random(31)
    gene = dna.random_bases(rng, 300)
    finder = GeneFinder.fit(
        create_df(spark, "sequence string", [(gene,)]), str(tmp_path)
    )
    rows = [("G", "c", "N" * 50 + gene), ("H", "c", dna.other_strand(gene).lower())]

    predictions_df = finder.predict(
        create_df(spark, "genome_id string, seq_id string, sequence string", rows),
        broadcast_rows=0,
    )

    predictions_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "kmer" in line and "genome_id" in line
    ]
    expected = [("G", 51, 350, "+"), ("H", 1, 300, "-")]
    assert_same_rows(
        predictions_df.select("genome_id", "start_pos", "end_pos", "strand"), expected
    )
