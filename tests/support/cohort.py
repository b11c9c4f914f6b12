"""Load a cohort's tables and files as plain Python objects so tests can compute expected results by brute force."""

import csv
import gzip
import io
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict, namedtuple
from contextlib import suppress
from functools import cached_property

import duckdb
import pyarrow.parquet as pq

from tests.support.compare import group_by_key, to_tuples
from tests.support.dna import other_strand
from tests.support.made_up import TABLE_SCHEMAS

Marker = namedtuple("Marker", "genome_id record_no product sequence")
Contig = namedtuple("Contig", "genome_id record_no seq_id header sequence")
Model = namedtuple("Model", "id genus species file content")
Archive = namedtuple("Archive", "status rates exchanges annotations")

_TAXON_COLUMN_TYPES = {
    "sample_id": str,
    "taxon": str,
    "tradeoff": float,
    "abundance": float,
}
ARCHIVE_MEMBER_SCHEMAS = {
    "growth_rates.csv": _TAXON_COLUMN_TYPES | {"growth_rate": float},
    "exchanges.csv": _TAXON_COLUMN_TYPES | {"reaction": str, "flux": float},
    "annotations.csv": {"reaction": str, "metabolite": str, "description": str},
}


def is_finite_above(value, threshold=0.0):
    return value is not None and math.isfinite(value) and value > threshold


def is_held_out(key):
    return zlib.crc32(key.encode()) % 5 == 0


def parse_integer(text):
    number = float(text)
    if not number.is_integer():
        raise ValueError(text)
    return int(number)


def parse_value(text, converter):
    try:
        value = None if text in (None, "", "NA", "NaN") else converter(text)
    except ValueError:
        return None
    return value if value == value else None


def parse_csv_rows(content):
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def parse_typed_rows(content, schema):
    header, *rows = parse_csv_rows(content) or [[]]
    row_type = namedtuple("Line", schema)
    return [
        row_type(
            *(
                parse_value(dict(zip(header, row)).get(name), converter)
                for name, converter in schema.items()
            )
        )
        for row in rows
    ]


class Cohort:
    def __init__(self, folder):
        self.folder = folder
        self.path = str(folder)
        self._rows = {}

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                # Load via Arrow, because DuckDB would otherwise rely on Parquet statistics, which exclude NaN.
                if name in statement:
                    connection.from_arrow(
                        pq.read_table(self.folder / f"{name}.parquet")
                    ).create(name)
            return connection.sql(statement).to_arrow_table()

    def rows(self, name):
        if name not in self._rows:
            table = pq.read_table(self.folder / f"{name}.parquet")
            self._rows[name] = list(
                map(namedtuple("Row", table.column_names)._make, to_tuples(table))
            )
        return self._rows[name]

    def files(self, folder, suffix, table="work_files"):
        pattern = re.compile(f"{folder}/([^/]*){re.escape(suffix)}")
        return {
            m[1]: row.content
            for row in self.rows(table)
            if (m := pattern.fullmatch(row.file_path))
        }

    @cached_property
    def genome_files(self):
        return {
            r.file_name[:-7]: r.content
            for r in self.rows("genome_files")
            if r.file_name.endswith(".fna.gz")
        }

    @cached_property
    def genome_texts(self):
        texts = {}
        for genome_id, content in self.genome_files.items():
            try:
                if content:
                    texts[genome_id] = gzip.decompress(content).decode()
            except (OSError, EOFError, zlib.error):
                pass
        return texts

    @cached_property
    def contigs(self):
        contigs = []
        for genome_id, text in self.genome_texts.items():
            records = []
            for line in text.split("\n"):
                if line.startswith(">"):
                    records.append([line[1:].rstrip(" \t\r")])
                elif records:
                    records[-1] += line.upper().split()
            for record_no, (header, *lines) in enumerate(records, 1):
                contigs.append(
                    Contig(
                        genome_id,
                        record_no,
                        re.match("[^ \t]*", header)[0],
                        header,
                        "".join(lines),
                    )
                )
        return contigs

    @cached_property
    def contig_by_name(self):
        return {
            (contig.genome_id, contig.seq_id): contig.sequence
            for contig in reversed(self.contigs)
        }

    @cached_property
    def valid_regions(self):
        return sorted(
            {
                r._replace(note=None)
                for r in self.rows("rrna_regions")
                if r.strand in ("+", "-")
                and 1
                <= r.start_pos
                <= r.end_pos
                <= len(self.contig_by_name.get(r[:2], ""))
            }
        )

    @cached_property
    def markers(self):
        markers, marker_counts = [], Counter()
        for region in self.valid_regions:
            marker_counts[region.genome_id] += 1
            bases = self.contig_by_name[region[:2]][
                region.start_pos - 1 : region.end_pos
            ]
            sequence = bases if region.strand == "+" else other_strand(bases)
            markers.append(
                Marker(
                    region.genome_id,
                    marker_counts[region.genome_id],
                    region.product,
                    sequence,
                )
            )
        return markers

    @cached_property
    def asvs(self):
        return {row.seq_id: row.sequence for row in self.rows("asv_sequences")}

    @cached_property
    def archives(self):
        return {
            stem: _open_archive(content)
            for stem, content in self.files("growth", ".zip").items()
        }

    @cached_property
    def readable(self):
        return {
            stem: archive
            for stem, archive in self.archives.items()
            if archive.status == "ok"
        }

    def lines(self, table):
        return [
            row for archive in self.readable.values() for row in getattr(archive, table)
        ]

    @cached_property
    def diets(self):
        schema = {"reaction": str, "flux": float}
        bundles = self.files("bundles", ".qza").items()
        return group_by_key(
            (name, row)
            for name, qza in bundles
            for *_, row in _iter_bundle_rows(qza, "medium.csv", schema)
        )

    @cached_property
    def catalogs(self):
        catalogs = defaultdict(list)
        for folder, table in (
            ("bundles", "work_files"),
            ("releases", "model_releases"),
        ):
            for name, qza in self.files(folder, ".qza", table).items():
                for archive, prefix, row in _iter_bundle_rows(
                    qza, "manifest.csv", dict.fromkeys(Model._fields[:4], str)
                ):
                    content = None
                    with suppress(KeyError, zipfile.BadZipFile, zlib.error):
                        content = row.file and archive.read(prefix + row.file)
                    catalogs[f"{folder}/{name}.qza"].append(Model(*row, content))
        return dict(sorted(catalogs.items()))

    @cached_property
    def releases(self):
        """Map each release path to its models by species, keeping the lowest model ID per species."""
        releases = {}
        for path, models in self.catalogs.items():
            if path.startswith("releases/"):
                by_species = group_by_key(
                    (m.species, m) for m in models if None not in (m.id, m.species)
                )
                releases[path] = {
                    species: min(candidates, key=lambda m: m.id)
                    for species, candidates in by_species.items()
                }
        return releases

    @cached_property
    def samples(self):
        return {row.sample_id for row in self.rows("taxon_profiles")} - {None}

    @cached_property
    def modelled_species(self):
        return {row.species for row in self.rows("model_catalog")} - {None}

    def shares(self, rank):
        totals = defaultdict(Counter)
        for row in self.rows("taxon_profiles"):
            if is_finite_above(row.abundance) and None not in (
                row.sample_id,
                getattr(row, rank),
            ):
                totals[row.sample_id][getattr(row, rank)] += row.abundance
        return {
            sample_id: _normalize(abundances)
            for sample_id, abundances in totals.items()
        }

    @cached_property
    def communities(self):
        modelled = self.modelled_species
        members_by_sample = {
            sample_id: {
                name: abundance
                for name, abundance in abundances.items()
                if abundance > 0.0001 and name in modelled
            }
            for sample_id, abundances in self.shares("species").items()
        }
        return {
            sample_id: _normalize(members)
            for sample_id, members in members_by_sample.items()
            if members
        }

    @cached_property
    def latest_rates(self):
        rows = self.rows("tradeoff_rates")
        latest_attempts = dict(sorted({(row.sample_id, row.attempt) for row in rows}))
        return [row for row in rows if row.attempt == latest_attempts[row.sample_id]]


def _normalize(abundances):
    total = sum(abundances.values())
    return {name: abundance / total for name, abundance in abundances.items()}


def _iter_bundle_rows(content, member, schema):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        tables = {
            name: archive.read(name)
            for name in archive.namelist()
            if name.endswith(f"/data/{member}")
        }
    except (zipfile.BadZipFile, zlib.error):
        return
    for name, table in tables.items():
        yield from (
            (archive, name.removesuffix(member), row)
            for row in parse_typed_rows(table, schema)
        )


def _open_archive(content):
    status = "not_zip" if content else "empty"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        status = (
            "corrupt_member"
            if set(ARCHIVE_MEMBER_SCHEMAS) <= set(archive.namelist())
            else "missing_member"
        )
        return Archive(
            "ok",
            *(
                parse_typed_rows(archive.read(name), schema)
                for name, schema in ARCHIVE_MEMBER_SCHEMAS.items()
            ),
        )
    except (zipfile.BadZipFile, zlib.error, KeyError):
        return Archive(status, None, None, None)
