"""Generate a small synthetic test cohort with edge-case rows and deliberately corrupted files."""

import csv
import gzip
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from itertools import batched
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.dna import with_substitutions, other_strand, random_bases

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "genome_files": dict(file_name=TEXT, modified_at=TIME, content=pa.binary()),
    "rrna_regions": dict(
        genome_id=TEXT,
        seq_id=TEXT,
        start_pos=INT,
        end_pos=INT,
        strand=TEXT,
        product=TEXT,
        note=TEXT,
    ),
    "asv_sequences": dict(seq_id=TEXT, header=TEXT, sequence=TEXT),
    "asv_counts": dict(
        sample_id=TEXT,
        asv=TEXT,
        count=LONG,
        batch_id=TEXT,
        sequenced_at=TIME,
        loaded_at=TIME,
    ),
    "search_hits": dict(
        hit_order=LONG,
        asv=TEXT,
        taxid=TEXT,
        accession=TEXT,
        title=TEXT,
        query_length=INT,
    )
    | dict(
        align_length=INT, nident=INT, pident=REAL, bitscore=REAL, evalue=REAL, score=INT
    ),
    "taxonomy_key": dict(id=TEXT, genus=TEXT, species=TEXT, strain=TEXT, family=TEXT),
    "taxon_profiles": dict(
        row_no=LONG, sample_id=TEXT, abundance=REAL, genus=TEXT, species=TEXT
    ),
    "model_catalog": dict(id=TEXT, genus=TEXT, species=TEXT, exchanges=pa.list_(TEXT)),
    "taxon_overrides": dict(rule_order=LONG, a=TEXT, b=TEXT),
    "diet_medium": dict(reaction=TEXT, flux=REAL),
    "tradeoff_rates": dict(
        sample_id=TEXT, taxon=TEXT, tradeoff=REAL, abundance=REAL, growth_rate=REAL
    )
    | dict(attempt=INT, loaded_at=TIME),
    "sample_metadata": dict(
        sample_id=TEXT, subject_id=LONG, time_point=INT, phenotype=TEXT
    ),
    **dict.fromkeys(
        ["work_files", "tradeoff_files", "model_releases", "hit_files"],
        dict(file_path=TEXT, modified_at=TIME, content=pa.binary()),
    ),
}

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "001",
    "1",
    "_hidden",
    ".dot",
    "Kö 1.v2",
    "a:b",
    "x[1]*",
    "p%20q+",
    "～",
    "\U0001f9a0",
]
SAMPLES = ["POOL_CTRL", "BLANK", *EDGE_CASE_IDS, *(f"S{i}" for i in range(14))]
GENERA = ["Alpha", "Beta", "Gamma", "Delta", "Épsilon", 'Zeta, the "last"']
SPECIES = [
    f"{genus} {name}"
    for genus in GENERA
    for name in ("unus", "duo", "tres", "quattuor")
]
MISSPELLED_SPECIES = [
    "alpha_unus",
    "[Beta] duo",
    " Gamma  tres",
    "Delta dua",
    "Epsilon duo",
    "Alpha \U0001f9a0uo",
    "Al",
    "",
]
CSV_EDGE_CASES = [
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "tab\there",
    "back\\slash\\",
    '"quoted"',
    "#hash",
    "NA ",
]
REACTIONS = [f"EX_{name}" for name in ("ac", "but", "glc", "h2o", "lac", "β")]
# Simulates an HTML error page returned instead of the requested file.
ERROR_PAGE = b"<html><body>Not found</body></html>"
LEFT, RIGHT = "GATTACAGGCTA", "CCATGGTTAGCA"


def write_cohort(output_dir, seed, empty=False):
    rng = random.Random(seed)
    tables, genes = _generate_genomes(rng)
    tables["asv_sequences"] = _generate_asv_sequences(rng, genes)
    asvs = sorted({row[0] for row in tables["asv_sequences"]}) + ["unsequenced"]
    genome_ids = sorted({row[0] for row in tables["rrna_regions"]}) + ["only_in_hits"]
    tables |= {
        "asv_counts": _generate_counts(rng, asvs),
        "search_hits": _generate_hits(rng, asvs, genome_ids),
        "taxonomy_key": _key(rng, genome_ids),
        "tradeoff_rates": _generate_sweeps(rng),
        "work_files": [
            (path, _random_timestamp(rng), content)
            for path, content in _generate_work_files(rng).items()
        ],
        **_generate_profiles(rng),
        "sample_metadata": _generate_sample_sheet(rng),
        "tradeoff_files": [
            (path, _random_timestamp(rng), content)
            for path, content in _generate_sweep_files(rng).items()
        ],
        "model_releases": [
            (path, _random_timestamp(rng), content)
            for path, content in _generate_releases(rng).items()
        ],
        "hit_files": [
            (path, _random_timestamp(rng), content)
            for path, content in _generate_hit_files(rng).items()
        ],
    }
    return write_tables(output_dir, {} if empty else tables)


def write_tables(output_dir, tables):
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def csv_bytes(header, rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue().encode()


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _random_timestamp(rng):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(360 * 24))


def _choose_default_or_edge_case(rng, default, *edge_cases):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 6)


def _generate_genomes(rng):
    conserved = random_bases(rng, 40)
    genes = [
        random_bases(rng, 30) + conserved + LEFT + random_bases(rng, n) + RIGHT
        for n in (199, 200, 253, 320, 321)
    ]
    genes += [
        with_substitutions(rng, genes[2], 4),
        conserved + LEFT + random_bases(rng, 20) + LEFT + "ACG" * 75 + RIGHT * 2,
    ]
    files, regions, backbone = {}, [], random_bases(rng, 3000)
    for index, genome_id in enumerate(["G2", "G10", *EDGE_CASE_IDS, "G3", "G4"]):
        gene = genes[index % len(genes)]
        flank = (
            with_substitutions(rng, backbone, 3 * (index % 7))
            if index % 7 < 4
            else random_bases(rng, 500)
        )
        contigs = [
            ("c1 plus > strand\t ", gene + "RYKMBVDHSWN" + flank),
            ("c2\tminus", other_strand(gene).lower()),
        ]
        contigs += [("c1 the same name again", "ACGT" * 20), ("bare", "")]
        width, line_terminator = rng.choice([17, 60, 10_000]), rng.choice(
            ["\n", "\r\n", "\n\n"]
        )
        lines = [
            line
            for header, bases in contigs
            for line in (f">{header}", *map("".join, batched(bases, width)))
        ]
        fasta = "text before the first record\n" + line_terminator.join(lines)
        files[f"{genome_id}.fna.gz"] = gzip.compress(
            fasta[:99].encode()
        ) + gzip.compress(fasta[99:].encode())
        loci = [
            ("c1", 1, len(gene), "+", "16S_rRNA"),
            ("c2", 1, len(gene), "-", "16S_rRNA"),
        ][: 1 + index % 2]
        loci += [
            ("c1", len(gene) - 30, len(gene) + 45, "-", "5S_rRNA"),
            ("c1", 5, 5, "+", "23S_rRNA"),
        ]
        loci += [("c1", 9, 3, "+", "16S_rRNA"), ("c1", 0, 9, "+", "5S_rRNA")]
        loci += [("c2", 1, len(gene) + 1, "+", "5S_rRNA")]
        loci += [
            ("c1", 1, 50, ".", "16S_rRNA"),
            ("c9", 1, 50, "+", "16S_rRNA"),
            ("bare", 1, 1, "+", "5S_rRNA"),
        ]
        regions += [
            (genome_id, *locus, note)
            for locus in loci
            for note in [None, "twice"][: rng.randint(1, 2)]
        ]
    # Simulate failed downloads.
    valid_gzip = files["G2.fna.gz"]
    files |= {
        "empty.fna.gz": b"",
        "page.fna.gz": ERROR_PAGE,
        "cut.fna.gz": valid_gzip[:-5],
        "byte.fna.gz": b"\x1f",
    }
    files |= {"trail.fna.gz": valid_gzip + b"junk", "blank.fna.gz": gzip.compress(b"")}
    files |= {"G5.FNA.GZ": valid_gzip, "G6.fna.gz.tmp": valid_gzip}
    regions += [
        (genome_id, "c1", 1, 60, "+", "16S_rRNA", None)
        for genome_id in ("cut", "G5", "absent")
    ]
    rows = [(name, _random_timestamp(rng), content) for name, content in files.items()]
    return {"genome_files": rows, "rrna_regions": regions}, genes


def _generate_asv_sequences(rng, genes):
    sequences = [
        None,
        "",
        "ACGT",
        "acgt",
        "N" * 100,
        "N" * 100,
        random_bases(rng, 150),
        genes[3] * 2,
        "ACG" * 30,
    ]
    for gene in genes:
        read = gene[85:235]
        sequences += [
            read,
            read.lower(),
            other_strand(with_substitutions(rng, read, 2)),
        ]
        sequences += [
            with_substitutions(rng, read, 4),
            with_substitutions(rng, read, 5),
        ]
        sequences += [
            read[:70] + read[73:],
            read[:40] + "TT" + read[40:],
            read[:60] + "ß-" + read[62:],
            gene[20:120],
        ]
        sequences += [read[:75] + genes[0][160:235]]
    rows = [
        (f"ASV_{i}", f"ASV_{i} denoised", sequence)
        for i, sequence in enumerate(sequences)
    ]
    edge_cases_by_id = {
        ">marked": genes[1][90:200],
        "two words": "ACGTT",
        "é": genes[2][90:200],
    }
    rows += [
        (seq_id, seq_id, sequence) for seq_id, sequence in edge_cases_by_id.items()
    ]
    return _with_duplicates(rng, rows)


def _generate_counts(rng, asvs):
    rows = []
    for sample_id in SAMPLES + ["POOL_CTRL"] * 6:
        batch_id = f"batch{rng.randrange(4)}"
        sequenced_at = _random_timestamp(rng).replace(day=1)
        loaded_at = sequenced_at + timedelta(
            hours=72, microseconds=rng.choice([-1, 0, 1])
        )
        for asv in rng.sample(asvs, rng.choice([1, 12, 50])):
            count = _choose_default_or_edge_case(
                rng,
                rng.choice([1, 2, 40, 900]),
                0,
                0,
                -3,
                None if sample_id in ("S1", "1") else 2 * 10**9,
            )
            rows.append(
                (
                    sample_id,
                    asv,
                    count,
                    batch_id,
                    _choose_default_or_edge_case(rng, sequenced_at, None),
                    loaded_at,
                )
            )
    for sample_id, counts in {
        "zeros": [0, 0],
        "cancels": [5, -5],
        "negative": [3, -8, -1],
        "nulls": [None],
    }.items():
        rows += [
            (sample_id, f"ASV_{10 + i}", count, "", None, _random_timestamp(rng))
            for i, count in enumerate(counts)
        ]
    return _with_duplicates(rng, rows)


def _generate_hits(rng, asvs, genome_ids):
    rows = []
    for asv in asvs[3:]:
        for _ in range(1500 if asv == "ASV_12" else rng.randint(1, 7)):
            accession = rng.choice(
                genome_ids[:2] if asv == "ASV_12" else genome_ids[len(rows) % 4 :: 4]
            )
            title = (
                f'{accession} {rng.randrange(400)} "16S"'
                + _choose_default_or_edge_case(rng, "", "\tgene", "\r\n", " ")
            )
            pident = _choose_default_or_edge_case(
                rng, rng.choice([100.0, 97.0, 96.999, 100 / 3]), nan, 0.0, 0.00123
            )
            scores = rng.choice([468.0, 462.5, 90.0]), 4e-132, rng.randrange(99)
            scores = _choose_default_or_edge_case(
                rng, scores, (None, None, None), (nan, 0.0, 1), (inf, 0.0, 2)
            )
            lengths = (
                253,
                _choose_default_or_edge_case(rng, rng.choice([253, 230, 229]), 0, 300),
                200,
            )
            rows.append(
                (
                    asv,
                    rng.choice(["N/A", "0", "", None]),
                    accession,
                    title,
                    *lengths,
                    pident,
                    *scores,
                )
            )
    rows = _with_duplicates(rng, rows)
    return [
        (order, *row)
        for order, row in zip(rng.sample(range(10 * len(rows)), len(rows)), rows)
    ]


def _key(rng, genome_ids):
    rows = []
    for genome_id in genome_ids[2:-1] + genome_ids[2:6] + ["only_in_key"]:
        species = rng.choice(SPECIES)
        strain = _choose_default_or_edge_case(
            rng, f"{species} X1", None, "Beta lavalensis"
        )
        genus = _choose_default_or_edge_case(rng, species.rsplit(" ", 1)[0], None)
        rows.append(
            (
                genome_id,
                genus,
                _choose_default_or_edge_case(rng, species, None),
                strain,
                "Graecaceae",
            )
        )
    return _with_duplicates(
        rng, [*rows, ("G2", "Beta", "Beta sp.", "Beta lavalensis", None)]
    )


def _generate_profiles(rng):
    rows = [("unmodelled", 1.0, "Omega", "Omega ultima"), ("unnamed", 1.0, None, None)]
    rows += [("zeros", 0.0, "Alpha", SPECIES[0])]
    rows += [("seven", 0.1, "Beta", species) for species in SPECIES[3:10]] + [
        ("single", 2.0, "Beta", SPECIES[5])
    ]
    for sample_id in [*SAMPLES, None, "POOL_CTRL"]:
        for species in rng.choices(
            SPECIES + MISSPELLED_SPECIES + CSV_EDGE_CASES + [None], k=rng.randint(2, 30)
        ):
            abundance = _choose_default_or_edge_case(
                rng, rng.random() ** 3, 0.0, -0.1, None, nan, inf, 1e-7
            )
            genus = (
                species.rsplit(" ", 1)[0]
                if species in SPECIES
                else rng.choice([*GENERA, "Old", None, *CSV_EDGE_CASES])
            )
            rows.append((sample_id, abundance, genus, species))
    rows = _with_duplicates(rng, rows)
    model_species = [
        *SPECIES[:12],
        *SPECIES[20:],
        SPECIES[0],
        SPECIES[1],
        "Beta lavalensis",
        "A",
        "alpha unus",
    ]
    catalog = [
        (
            f"M{i + 1}",
            species.rsplit(" ", 1)[0],
            species,
            _choose_default_or_edge_case(
                rng, rng.choices([*REACTIONS, None], k=4), None, []
            ),
        )
        for i, species in enumerate(model_species)
    ]
    rules = [
        ("alpha_unus", "Delta unus"),
        ("Delta unus", "Beta unus"),
        ("Delta duo", "alpha_unus"),
        ("Old", "Gamma"),
    ]
    rules += [
        ("[Beta] duo", "wrong"),
        ("Alpha duo", "swap"),
        ("swap", "Alpha duo"),
        ("[Beta] duo", "Beta duo"),
    ]
    rules += [
        (None, "Alpha unus"),
        ("Alpha tres", "Beta tres"),
        ("Alpha tres", None),
        ("Al", "Al"),
        ("Alpha", None),
    ]
    diet = [
        ("EX_ac", 0.3),
        ("EX_ac", 0.1),
        ("EX_but", None),
        ("EX_glc", inf),
        ("EX_glc", 0.01),
        ("EX_h2o", nan),
    ]
    return {
        "taxon_profiles": [
            (row_no, *row)
            for row_no, row in zip(rng.sample(range(5 * len(rows)), len(rows)), rows)
        ],
        "model_catalog": [*catalog, ("M0", None, None, None)],
        "taxon_overrides": [(3 * order, *rule) for order, rule in enumerate(rules)][
            ::-1
        ],
        "diet_medium": [*diet, ("EX_lac", 0.0), ("EX_unused", 5.0)],
    }


def _generate_sweeps(rng):
    rows = []
    for sample_id in SAMPLES:
        for attempt in rng.sample([1, 2, 3], rng.randint(1, 3)):
            tradeoffs = [None, nan, inf, *(step / 10 for step in range(1, 11))][
                : rng.choice([2, 8, 13, 13])
            ]
            for taxon in rng.sample(SPECIES, 5):
                abundance = _choose_default_or_edge_case(
                    rng, rng.random(), None, 0.0, nan
                )
                for tradeoff in tradeoffs:
                    rate = _choose_default_or_edge_case(
                        rng, rng.random(), None, nan, inf, 0.0, 1e-6, -1e-9
                    )
                    rows.append(
                        (
                            sample_id,
                            taxon,
                            tradeoff,
                            abundance,
                            rate,
                            attempt,
                            _random_timestamp(rng),
                        )
                    )
    return _with_duplicates(
        rng, rows + [(*row[:4], rng.random(), *row[5:]) for row in rows[::40]]
    )


def _generate_csv_file(rng, header, rows):
    records = [header, *_with_duplicates(rng, rows)]
    variant = rng.randrange(4)
    if variant == 1:
        records = [record[::-1] for record in records]
    elif variant == 2:
        records = [[i or "", *record] for i, record in enumerate(records)]
    elif variant == 3:
        records = [
            [*record, "1e-06" if i else "tolerance"] for i, record in enumerate(records)
        ]
    return csv_bytes(records[0], records[1:], rng.choice(["\n", "\r\n"]))


def _generate_result_members(rng, sample_id, n_taxa):
    tradeoff = _choose_default_or_edge_case(rng, 0.6, 0.5)
    rates = []
    exchanges = []
    for taxon in rng.sample(SPECIES[12:], n_taxa):
        common_fields = [
            _choose_default_or_edge_case(rng, sample_id, sample_id, "NA"),
            taxon,
            tradeoff,
            _choose_default_or_edge_case(rng, rng.random(), 0, "", -0.5),
        ]
        rates.append(
            [
                *common_fields,
                _choose_default_or_edge_case(
                    rng,
                    rng.choice([0.25, 0.5, rng.random()]),
                    "NaN",
                    "1e-06",
                    "fast",
                    0,
                ),
            ]
        )
        for reaction in rng.choices([*REACTIONS, "NA"], k=5):
            exchanges.append(
                [
                    *common_fields,
                    reaction,
                    _choose_default_or_edge_case(
                        rng, rng.uniform(-2, 2), 0, "NA", "1d"
                    ),
                ]
            )
    annotations = [
        [
            reaction,
            _choose_default_or_edge_case(rng, reaction[3:], "", "other"),
            _choose_default_or_edge_case(rng, "plain", *CSV_EDGE_CASES),
        ]
        for reaction in rng.sample([*REACTIONS, ""], 4)
    ]
    common_fields = ["sample_id", "taxon", "tradeoff", "abundance"]
    return {
        "growth_rates.csv": _generate_csv_file(
            rng, [*common_fields, "growth_rate"], rates
        ),
        "exchanges.csv": _generate_csv_file(
            rng, [*common_fields, "reaction", "flux"], exchanges
        ),
        "annotations.csv": _generate_csv_file(
            rng, ["reaction", "metabolite", "description"], annotations
        ),
    }


def _generate_work_files(rng):
    files = {}
    for sample_id in [*SAMPLES[1:-1], "unlisted"]:
        files[f"growth/{sample_id}.zip"] = zip_bytes(
            _generate_result_members(rng, sample_id, 0 if sample_id == "S0" else 6)
        )
        n_reactions = _choose_default_or_edge_case(
            rng, rng.randrange(9999), "1e+03", "12.0", "NA", "1.5"
        )
        row = [sample_id, "model.bin", n_reactions, 800, rng.choice(["a", "b", ""])]
        header = ["sample_id", "file", "n_reactions", "n_metabolites", "solver"][
            : _choose_default_or_edge_case(rng, 5, 4)
        ]
        files[f"manifests/{sample_id}.csv"] = _generate_csv_file(
            rng, header, [row[: len(header)]] * _choose_default_or_edge_case(rng, 1, 2)
        )
    members = _generate_result_members(rng, "S5", 3)
    uncompressed_zip = zip_bytes(members, zipfile.ZIP_STORED)
    diet = csv_bytes(
        ["flux", "reaction"],
        [[1.5, "EX_ac"], [1.5, "EX_ac"], ["NA", "EX_β"], ["much", ""]],
    )
    similar_names = "d/provenance/medium.csv", "d/data/Medium.csv"
    # Add deliberately corrupted files and valid files with unusual layouts.
    return files | {
        "growth/S1.zip": b"",
        "growth/S2.zip": ERROR_PAGE,
        "growth/S3.zip": uncompressed_zip[:-30],
        "growth/S4.zip": zip_bytes(dict(list(members.items())[:2])),
        "growth/S5.zip": uncompressed_zip.replace(b"metabolite", b"metaboliTe"),
        "growth/S6 (copy).zip": files["growth/S6.zip"],
        "growth/S7.zip.tmp": files["growth/S7.zip"],
        "manifests/S1.csv": b"",
        "manifests/S2.csv": b"sample_id,solver\n",
        "matrices/b1.csv": b'"","001","a,b","NA"\r\n"ASV_1",0,1e+05,NA\r\n"007",,1.5,-2\r\n"007",x,3.0,4\r\nshort,1',
        "matrices/_b.2.csv": "asv,001,Kö 1.v2\nNA,7,8\n".encode(),
        "matrices/empty.csv": b"",
        "bundles/diet.qza": zip_bytes(
            dict.fromkeys(["d/data/medium.csv", *similar_names], diet)
        ),
        "bundles/two.qza": zip_bytes(
            {"a/data/medium.csv": diet, "b/data/medium.csv": b"reaction\nEX_glc\n"}
        ),
        "bundles/models.qza": zip_bytes(
            {"d/data/manifest.csv": b"id,genus,species\nM1,Alpha,Alpha unus\n"}
        ),
        "bundles/page.qza": ERROR_PAGE,
        "bundles/bad.qza": zip_bytes(
            {"d/data/medium.csv": diet}, zipfile.ZIP_STORED
        ).replace(b"much", b"mush"),
    }


def _generate_sample_sheet(rng):
    return [
        (
            sample_id,
            rng.choice([-1, 0, 1, 2, 3, 7, 10**12]),
            _choose_default_or_edge_case(rng, rng.randrange(-2, 3), None),
            _choose_default_or_edge_case(
                rng, rng.choice(["healthy", "flare"]), None, "Flare", "rémission"
            ),
        )
        for sample_id in [*SAMPLES[2:], "unlisted", "never sequenced"]
    ]


def _generate_sweep_files(rng):
    files = {}
    for sample_id in [*SAMPLES[:-1], "unlisted"]:
        header = ["sample_id", "taxon", "tradeoff", "growth_rate", "abundance"][
            : _choose_default_or_edge_case(rng, 5, 4)
        ]
        rows = [
            [
                sample_id,
                taxon,
                tradeoff,
                _choose_default_or_edge_case(rng, rng.random(), "NaN", "slow"),
                rng.random(),
            ][: len(header)]
            for taxon in rng.sample(SPECIES, 3)
            for tradeoff in ("", 0.5, 1)
        ]
        files[f"tradeoffs/{sample_id}.csv"] = _generate_csv_file(rng, header, rows)
    # Add deliberately corrupted and misnamed files.
    return files | {
        "tradeoffs/S1.csv": b"",
        "tradeoffs/S2.csv": b"sample_id,taxon\n",
        "tradeoffs/S3.csv": b"sample_id,taxon,tradeoff\n\nother,Alpha unus,0.5\nS3,Alp",
        "tradeoffs/S4.csv": b"\n",
        "tradeoffs/S5 (copy).csv": files["tradeoffs/S5.csv"],
        "tradeoffs/S6.csv.tmp": files["tradeoffs/S6.csv"],
    }


def _generate_releases(rng):
    files = {}
    for name in ("1.0", "1.0-b", "2.0 %41é"):
        models = [
            (f"R{n}", species)
            for n, species in enumerate(SPECIES + SPECIES[2:5])
            if rng.random() < 0.8
        ]
        rows = [
            [
                _choose_default_or_edge_case(rng, id_, "NA"),
                "Genus",
                _choose_default_or_edge_case(rng, species, ""),
                f"{id_} é.json",
            ]
            for id_, species in models
        ]
        rows += [
            ["R0", "Genus", SPECIES[0], "second line.json"],
            ["R1", "Genus", SPECIES[7], ""],
        ]
        members = {
            "m/data/manifest.csv": _generate_csv_file(
                rng, ["id", "genus", "species", "file"], rows
            )
        }
        for id_, _ in models[1:]:
            model_json = json.dumps(
                {
                    "exchanges": REACTIONS[
                        len(id_) : _choose_default_or_edge_case(rng, 5, 4, 0)
                    ]
                    * 2
                }
            )
            # Truncate one model file to simulate corruption.
            members[f"m/data/{id_} é.json"] = (
                model_json[:9] if id_ == "R11" else model_json
            )
        files[f"releases/{name}.qza"] = zip_bytes(members, zipfile.ZIP_STORED)
    files["releases/1.0.qza"] = files["releases/1.0.qza"].replace(
        b"exchanges", b"exchangeZ", 1
    )
    return files | {
        "releases/3.0.qza": ERROR_PAGE,
        "releases/4.0.qza": zip_bytes({"m/data/manifest.csv": "id\n"}),
    }


def _generate_hit_files(rng):
    def generate_line():
        ids = (
            _choose_default_or_edge_case(
                rng, f"ASV_{rng.randrange(25)}", "", "NA", "é "
            ),
            "N/A",
            _choose_default_or_edge_case(rng, rng.choice(EDGE_CASE_IDS), ""),
        )
        title = rng.choice(
            ['an "open quote', "#hash", "space ", "carriage\rreturn", "", "NA"]
        )
        scores = _choose_default_or_edge_case(
            rng, "99.5", "NaN", ""
        ), _choose_default_or_edge_case(
            rng, rng.choice(["468", "4.68e2", "90"]), "NA", "Inf", "9x"
        )
        fields = "\t".join([*ids, title, "253", "253", "250", *scores, "1e-9", "7"])
        return _choose_default_or_edge_case(
            rng, fields, "", "Warning: made up", fields[:30], f"{fields}\t"
        ) + rng.choice(["\n", "\r\n"])

    files = {
        f"hits/{name}.tsv": "".join(generate_line() for _ in range(40)).encode()
        for name in EDGE_CASE_IDS
    }
    first_content = files["hits/001.tsv"]
    edge_case_files = {
        "hits/001 (copy).tsv": first_content.rstrip(),
        "hits/empty.tsv": b"",
    }
    return (
        files
        | edge_case_files
        | dict.fromkeys(
            ["hits/1.tsv.tmp", "hits/old/1.tsv", "other/1.tsv"], first_content
        )
    )
