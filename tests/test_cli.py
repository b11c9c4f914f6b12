"""End-to-end CLI tests using synthetic genome and read files."""

import gzip
import random

import pytest

from commensa.cli import main
from commensa.sources.results import read_results
from tests.support import dna
from tests.support.compare import assert_same_rows, read_output_rows
from tests.support.made_up import write_cohort, zip_bytes


@pytest.fixture
def run(tmp_path):
    return lambda command: main(command.replace("./", f"{tmp_path}/").split())


def test_pipeline_from_genomes_to_growth_rates(spark, tmp_path, run):
    genes = [dna.random_bases(random.Random(seed), 80) for seed in (1, 2)]
    (tmp_path / "genomes").mkdir()
    files = {
        "genomes/G1.fna.gz": gzip.compress(f">c\n{genes[0]}".encode()),
        "genomes/G2.fna.gz": gzip.compress(
            f">c\n{dna.other_strand(genes[1])}".encode()
        ),
        "regions.csv": b"genome_id,seq_id,start_pos,end_pos,strand,product\nG1,c,1,80,+,16S_rRNA\nG2,c,1,80,-,16S_rRNA",
        "asvs.fa": f">x\n{genes[0][10:70]}\n>y\n{genes[1][10:70]}\n".encode(),
        "matrix.csv": b"asv,001,002\nx,30,5\ny,10,0\n",
        "key.tsv": b"id\tgenus\tspecies\tstrain\nG1\tA\tA one\tNA\nG2\tB\tB old\tNA\n",
        "overrides.csv": b"A,B\nB old,B older\nB older,B two\n",
        "models.qza": zip_bytes(
            {
                "x/data/manifest.csv": "id,species,exchanges\nM1,A one,EX_a;EX_b\nM2,B two,\n"
            }
        ),
        "diet.qza": zip_bytes({"x/data/medium.csv": "reaction,flux\nEX_a,0.5\n"}),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    def find_single_path(pattern):
        (path,) = tmp_path.glob(pattern)
        return path

    run(
        "format-markers --genomes ./genomes --regions ./regions.csv --name gut --out ./db"
    )
    run("melt-counts --matrices ./matrix.csv --out ./counts")
    run(
        "annotate --batch-id b1 --counts ./counts --asv-fasta ./asvs.fa --database ./db/gut --out ./annotated"
    )
    run(
        f"map-taxa --abundances {find_single_path('annotated/b1/tables/*/abundances')} --key ./key.tsv --out ./profiles"
    )
    run(
        "check-coverage --abundances ./profiles --models ./models.qza --overrides ./overrides.csv --out ./qc"
    )
    stage_args = "--abundances ./qc/cleaned_abundances --models ./models.qza --medium ./diet.qza --cutoff 0.0001 --out ./run"
    run(
        f"tradeoff {stage_args} --growth-function commensa.stand_ins:proportional_growth --sample-limit 1"
    )
    run(
        f"grow {stage_args} --growth-function commensa.stand_ins:growth_with_uptake --tradeoff 0.5 --reuse-communities"
    )

    assert (
        read_output_rows(
            find_single_path("run/tradeoff/merged/*/distribution"), "n_samples"
        )
        == [("1",)] * 10
    )
    results = read_results(spark, find_single_path("run/growth/merged/*/results"))
    expected_rates = [
        ("001", "A one", 0.5, 0.75, 0.6),
        ("001", "B two", 0.5, 0.25, 0.2),
        ("002", "A one", 0.5, 1.0, 0.5),
    ]
    assert_same_rows(results.growth_rates, expected_rates)
    assert_same_rows(
        results.exchanges.select("reaction", "flux"),
        [("EX_a", -0.5), ("EX_b", 0.0)] * 2,
    )


def test_read_with_deletion_matches_source_genome_only_with_gapped_alignment(
    spark, tmp_path, run
):
    rng = random.Random(4)
    gene = dna.random_bases(rng, 250)
    read = gene[:125] + gene[126:]
    regions = "genome_id,seq_id,start_pos,end_pos,strand,product\n"
    for name, bases in {
        "source": gene,
        "decoy": read[:160] + dna.random_bases(rng, 90),
    }.items():
        (tmp_path / f"{name}.fna.gz").write_bytes(
            gzip.compress(f">c\n{bases}".encode())
        )
        regions += f"{name},c,1,250,+,16S_rRNA\n"
    (tmp_path / "regions.csv").write_text(regions)
    (tmp_path / "asvs.fa").write_text(f">x\n{read}\n")
    (tmp_path / "counts.csv").write_text("sample_id,asv,count\nS,x,5\n")
    annotate_command = "annotate --batch-id b --counts ./counts.csv --asv-fasta ./asvs.fa --database ./db/gut --out ./out"

    run("format-markers --genomes ./ --regions ./regions.csv --name gut --out ./db")
    for options in ("", "--with-gaps", "--with-gaps"):
        run(f"{annotate_command} {options}")

    ungapped_dir, *gapped_dirs = sorted(tmp_path.glob("out/b/tables/0*"))
    assert len(gapped_dirs) == len(list(tmp_path.glob("out/b/search/0*"))) == 2
    assert read_output_rows(ungapped_dir / "abundances", "genome_id") == [("decoy",)]
    for output_dir in gapped_dirs:
        best_hits_df = spark.read.csv(
            str(output_dir / "best_hits"), sep="\t", header=True
        )
        expected = [("source", "250", "99.6", "true")]
        assert_same_rows(
            best_hits_df.selectExpr(
                "accession", "align_length", "pident", "lower(passed)"
            ),
            expected,
        )


def test_tradeoff_and_grow_pass_model_files_diet_and_solver_to_growth_function(
    spark, tmp_path, run
):
    models = {
        "x/data/manifest.csv": "id,species,file\nM1,A one,a.json\nM2,B two,absent.json\n"
    }
    (tmp_path / "models.qza").write_bytes(
        zip_bytes(models | {"x/data/a.json": '{"exchanges": ["EX_a", "EX_b"]}'})
    )
    (tmp_path / "diet.qza").write_bytes(
        zip_bytes({"x/data/medium.csv": "reaction,flux\nEX_a,4\nEX_c,1\n"})
    )
    (tmp_path / "shares.csv").write_text(
        "sample_id,species,abundance\n001,A one,1\n002,B two,1\n"
    )
    stage_args = "--abundances ./shares.csv --models ./models.qza --medium ./diet.qza --cutoff 0 --out ./run --solver exact"
    stage_args += " --growth-function commensa.stand_ins:growth_from_model_files --samples-per-task 5 --samples-per-commit 1"

    run(f"tradeoff {stage_args}")
    run(f"grow {stage_args} --tradeoff 0.5")
    run("compare-models --bundles ./ --out ./compared")

    assert (
        spark.read.parquet(f"{tmp_path}/run/tradeoff/outcomes/folded/0*/rows").count()
        == 20
    )
    for table_glob in (
        "tradeoff/merged/*/rates",
        "growth/merged/*/results/growth_rates",
    ):
        rates_df = spark.read.parquet(f"{tmp_path}/run/{table_glob}").filter(
            "tradeoff = 0.5"
        )
        assert_same_rows(
            rates_df.select("sample_id", "growth_rate", "n_diet_lines", "solver"),
            [("001", 2.0, 2, "exact")],
        )
    assert read_output_rows(tmp_path / "compared/rejected", "reason") == [
        ("missing_member",)
    ]


def test_finds_regions_in_full_length_chromosome(spark, tmp_path, run):
    rng = random.Random(3)
    left_primer, gene, right_primer = (
        dna.random_bases(rng, length) for length in (20, 250, 20)
    )
    chromosome = dna.random_bases(rng, 3_000_000) + dna.other_strand(
        left_primer + gene + right_primer
    )
    (tmp_path / "known.fna.gz").write_bytes(gzip.compress(f">c\n{gene}".encode()))
    (tmp_path / "new.fna.gz").write_bytes(
        gzip.compress(f">c\n{chromosome}".encode(), 1)
    )
    (tmp_path / "known.csv").write_text(
        "genome_id,seq_id,start_pos,end_pos,strand,product\nknown,c,1,250,+,16S_rRNA"
    )

    run("store-genomes --genomes ./ --out ./store")
    run(
        "extract-regions --genomes ./store --regions ./known.csv --name known --out ./genes"
    )
    run("learn-genes --genomes ./store --regions ./known.csv --out ./model")
    run("find-genes --genomes ./ --model ./model --out ./by_model")
    run(
        f"find-amplicons --genomes ./ --left {left_primer} --right {right_primer.lower()} --length 200 300 --out ./by_primers"
    )

    columns = ("genome_id", "start_pos", "end_pos", "strand")
    expected_new_region = ("new", "3000021", "3000270", "-")
    assert sorted(read_output_rows(tmp_path / "by_model", *columns)) == [
        ("known", "1", "250", "+"),
        expected_new_region,
    ]
    assert read_output_rows(tmp_path / "by_primers", *columns) == [expected_new_region]
    assert (
        "".join(part.read_text() for part in tmp_path.glob("genes/part-*"))
        == f">known 1 16S_rRNA\n{gene}\n"
    )


def test_ingests_external_hits_and_results(spark, tmp_path, run):
    members = dict.fromkeys(
        ["growth_rates.csv", "exchanges.csv", "annotations.csv"], "sample_id\n001\n"
    )
    (tmp_path / "work").mkdir()
    (tmp_path / "work/001.zip").write_bytes(zip_bytes(members))
    (tmp_path / "work/001.csv").write_text("sample_id,solver\n001,exact\n")
    (tmp_path / "counts.csv").write_text(
        "asv,sample_id,count\nx,001,3\ny,001,1\nx,002,0\n"
    )
    (tmp_path / "asvs.fa").write_text(">x\nACGT\n")
    (tmp_path / "hits.tsv").write_text(
        "x\tN/A\tG1\tG1 1 16S_rRNA\t4\t4\t4\t100\t8.4\t0.1\t4\n"
    )

    run("screen-counts --counts ./counts.csv --asv-fasta ./asvs.fa --out ./screened")
    run(
        "annotate-hits --batch-id b1 --counts ./counts.csv --hits ./hits.tsv --out ./annotated"
    )
    run(
        "remove-chimeras --counts ./counts.csv --asv-fasta ./asvs.fa --hits ./hits.tsv --out ./cleaned"
    )
    run("follow-hits --hits ./ --out ./followed")
    run(
        "merge-results --archives ./work --samples ./counts.csv --ignore-samples 002 --out ./strict"
    )
    run("merge-partial --archives ./work --out ./partial")
    run("merge-manifests --manifests ./work --out ./manifest")
    run(
        "merge-tradeoffs --tradeoffs ./work --samples ./counts.csv --ignore-samples 002 --out ./sweep"
    )

    assert (
        spark.read.parquet(str(tmp_path / "screened/screening=accepted")).count() == 2
    )
    assert spark.read.parquet(str(tmp_path / "cleaned/counts.parquet")).count() == 3
    assert read_output_rows(
        *tmp_path.glob("followed/reports/*/best_hits"), "asv", "file"
    ) == [("x", "hits.tsv")]
    (abundances_path,) = tmp_path.glob("annotated/b1/tables/*/abundances")
    assert read_output_rows(abundances_path, "genome_id", "abundance") == [
        ("G1", "0.75"),
        ("NA", "0.25"),
        ("G1", "NA"),
    ]
    assert [
        read_results(spark, tmp_path / name).exchanges.count()
        for name in ("strict", "partial", "work")
    ] == [1] * 3
    for merged_dir in ("manifest", "sweep/rates"):
        assert read_output_rows(tmp_path / merged_dir, "sample_id", "solver") == [
            ("001", "exact")
        ]


def test_runs_query_by_name(spark, tmp_path, run):
    write_cohort(tmp_path, seed=1)
    run("query --name sequences.genome_funnel --data ./ --out ./funnel")
    audit_summary = read_output_rows(
        tmp_path / "funnel", "n_found", "n_non_empty", "n_valid", "n_intact"
    )
    assert audit_summary == [("20", "19", "17", "15")]


def test_rejects_unknown_command():
    with pytest.raises(SystemExit):
        main(["shrink"])
