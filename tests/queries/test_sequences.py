"""Test sequence queries against brute-force references and ML queries against held-out data."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise

from commensa.queries import sequences
from tests.support import dna
from tests.support.cohort import is_held_out
from tests.support.compare import assert_same_rows, group_by_key, to_tuples


def test_genome_funnel(spark, cohort):
    files = cohort.genome_files.values()
    n_gzip = sum(content.startswith(b"\x1f\x8b") for content in files)
    expected = len(files), sum(map(bool, files)), n_gzip, len(cohort.genome_texts)
    assert to_tuples(sequences.genome_funnel(spark, cohort.path)) == [expected]


def test_locate_marker_regions(spark, cohort):
    expected = []
    for contig in cohort.contigs:
        for strand, bases in dna.get_strands(contig.sequence):
            for motif in re.finditer("(?<=GATTACAGGCTA)", bases):
                start = motif.start()
                end = bases.find("CCATGGTTAGCA", motif.start())
                if 200 <= end - start <= 320:
                    span = (
                        (start + 1, end)
                        if strand == "+"
                        else (len(bases) - end + 1, len(bases) - start)
                    )
                    expected.append(
                        (
                            contig.genome_id,
                            contig.record_no,
                            strand,
                            *span,
                            bases[start:end],
                        )
                    )
    assert_same_rows(sequences.locate_marker_regions(spark, cohort.path), expected)


def test_build_kmer_index(spark, cohort):
    expected = [
        (kmer, m.genome_id, m.record_no, pos + 1)
        for m in cohort.markers
        for pos, kmer in dna.words(m.sequence)
    ]
    assert sorted(to_tuples(sequences.build_kmer_index(spark, cohort.path))) == sorted(
        expected
    )


def test_conserved_kmers(spark, cohort):
    marker_counts = Counter(
        kmer
        for marker in cohort.markers
        for kmer in {kmer for _, kmer in dna.words(marker.sequence)}
    )
    total = len(cohort.markers)
    expected = [
        (kmer, n, total) for kmer, n in marker_counts.items() if 20 * n >= total
    ]
    assert_same_rows(sequences.conserved_kmers(spark, cohort.path), expected)


def test_dereplicate_markers(spark, cohort):
    species = group_by_key(
        (row.id, row.species)
        for row in cohort.rows("taxonomy_key")
        if row.species is not None
    )
    expected = []
    for sequence, markers in group_by_key(
        (m.sequence, m) for m in cohort.markers if m.product == "16S_rRNA"
    ).items():
        genomes = {marker.genome_id for marker in markers}
        species_names = {
            name for genome_id in genomes for name in species.get(genome_id, ())
        }
        expected.append(
            (
                *min(markers)[:2],
                len(sequence),
                len(markers),
                len(genomes),
                len(species_names),
            )
        )
    assert_same_rows(sequences.dereplicate_markers(spark, cohort.path), expected)


def test_search_marker_database(spark, cohort):
    search = dna.SeededSearch(cohort.markers)
    db_length = sum(len(marker.sequence) for marker in cohort.markers)
    expected = []
    for asv, query in cohort.asvs.items():
        for rank, (marker, strand, score, length, matches) in enumerate(
            search.hits(query)[:500], 1
        ):
            bitscore = (1.33 * score - math.log(0.62)) / math.log(2)
            metrics = (
                len(query),
                length,
                matches,
                100 * matches / length,
                bitscore,
                len(query) * db_length * 2**-bitscore,
                score,
            )
            expected.append(
                (asv, rank, marker.genome_id, marker.record_no, strand, *metrics)
            )
    assert_same_rows(sequences.search_marker_database(spark, cohort.path), expected)


def test_gapped_marker_search(spark, cohort):
    search = dna.SeededSearch(cohort.markers)
    sequence_by_key = {m[:2]: dna.normalize_bases(m.sequence) for m in cohort.markers}
    candidates = {
        asv: {diagonal[:3] for diagonal in search.diagonals(query)}
        for asv, query in cohort.asvs.items()
    }
    rows = to_tuples(sequences.gapped_marker_search(spark, cohort.path))
    assert sorted(row[0] for row in rows) == sorted(
        asv for asv, seed_hits in candidates.items() if seed_hits
    )
    for asv, genome_id, record_no, strand, score in rows:
        expected = {
            (orientation, marker): dna.local_alignment_score(bases, marker)
            for orientation, bases, marker in candidates[asv]
        }
        assert (
            score
            == expected[strand, sequence_by_key[genome_id, record_no]]
            == max(expected.values())
        ), asv


def test_gapped_marker_hits(spark, cohort):
    search = dna.SeededSearch(cohort.markers)
    expected = []
    for asv, query in cohort.asvs.items():
        hits = search.gapped_hits(
            query, lambda *pair: (float(dna.local_alignment_score(*pair)),)
        )
        expected += [
            (asv, rank, *marker[:2], *alignment)
            for rank, (marker, *alignment) in enumerate(hits[:500], 1)
        ]
    hits_df = sequences.gapped_marker_hits(spark, cohort.path)
    assert_same_rows(
        hits_df.select("asv", "hit_rank", "genome_id", "record_no", "strand", "score"),
        expected,
    )
    n_edits = hits_df.align_length - hits_df.nident
    assert hits_df.filter(
        ~(hits_df.nident - hits_df.score).between(2 * n_edits, 2.5 * n_edits)
    ).isEmpty()


def test_cluster_asv_variants(spark, cohort):
    cluster_by_asv = dna.hamming_clusters(cohort.asvs)
    sizes = Counter(cluster_by_asv.values())
    expected = [
        (asv, cluster, sizes[cluster]) for asv, cluster in cluster_by_asv.items()
    ]
    assert_same_rows(sequences.cluster_asv_variants(spark, cohort.path), expected)


def test_screen_chimeras(spark, cohort):
    scored_hits = (
        hit
        for hit in cohort.rows("search_hits")
        if hit.bitscore is not None and math.isfinite(hit.bitscore)
    )
    hit_groups = group_by_key((hit.asv, hit) for hit in scored_hits).values()
    best_hits = (
        min(hits, key=lambda hit: (-hit.bitscore, hit.accession, hit.hit_order))
        for hits in hit_groups
    )
    trusted = {
        h.asv
        for h in best_hits
        if h.pident >= 97 and h.align_length and h.query_length / h.align_length <= 1.1
    }
    read_counts = group_by_key(
        (row.asv, max(row.count or 0, 0)) for row in cohort.rows("asv_counts")
    )
    expected = [
        (*row, sum(read_counts.get(row[0], ())))
        for row in dna.classify_chimeras(cohort.asvs, trusted)
    ]
    result_df = sequences.screen_chimeras(spark, cohort.path)
    assert result_df.dtypes[2:] == [("cut", "int"), ("reads", "bigint")]
    assert_same_rows(result_df, expected)


def test_similar_genomes(spark, cohort):
    kmers = {
        genome_id: {
            min(kmer, dna.other_strand(kmer))
            for _, kmer in dna.words("N".join(contigs), 21)
        }
        for genome_id, contigs in group_by_key(
            (contig.genome_id, contig.sequence) for contig in cohort.contigs
        ).items()
    }
    genomes_by_kmer = group_by_key(
        (kmer, genome_id) for genome_id in sorted(kmers) for kmer in kmers[genome_id]
    )
    shared_counts = Counter()
    for genome_ids, n_kmers in Counter(map(tuple, genomes_by_kmer.values())).items():
        shared_counts.update(dict.fromkeys(combinations(genome_ids, 2), n_kmers))
    jaccard = {
        (a, b): n / (len(kmers[a]) + len(kmers[b]) - n)
        for (a, b), n in shared_counts.items()
    }

    rows = to_tuples(sequences.similar_genomes(spark, cohort.path))
    estimates = {(a, b): similarity for a, b, similarity in rows}
    similar_pairs = {pair for pair, similarity in jaccard.items() if similarity >= 0.6}
    assert len(estimates) == len(rows)
    assert len(similar_pairs & set(estimates)) >= 0.95 * len(similar_pairs)
    assert all(
        jaccard[pair] >= 0.4 and abs(jaccard[pair] - similarity) <= 0.1
        for pair, similarity in estimates.items()
    )
    assert all(
        estimates[pair] == 1 for pair, similarity in jaccard.items() if similarity == 1
    )


def test_predict_marker_genes(spark, cohort):
    rows = to_tuples(sequences.predict_marker_genes(spark, cohort.path))
    assert all(held_out == is_held_out(genome_id) for genome_id, *_, held_out in rows)
    predicted = group_by_key((row[:3], row[3:5]) for row in sorted(rows))
    for (genome_id, seq_id, _), spans in predicted.items():
        assert all(
            1 <= start <= end <= len(cohort.contig_by_name[genome_id, seq_id])
            for start, end in spans
        )
        assert all(first[1] < second[0] for first, second in pairwise(spans))

    def compute_match_rate(source_spans, target_spans):
        matched = [
            any(
                min(e1, e2) - max(s1, s2) + 1 >= 0.8 * (max(e1 - s1, e2 - s2) + 1)
                for s2, e2 in target_spans.get(strand_key, ())
            )
            for strand_key, spans in source_spans.items()
            for s1, e1 in spans
            if is_held_out(strand_key[0])
        ]
        return sum(matched) / len(matched)

    genes = [region for region in cohort.valid_regions if region.product == "16S_rRNA"]
    annotated = group_by_key(
        ((g.genome_id, g.seq_id, g.strand), (g.start_pos, g.end_pos)) for g in genes
    )
    if sum(is_held_out(gene.genome_id) for gene in genes) >= 20:
        assert compute_match_rate(annotated, predicted) >= 0.85
        assert compute_match_rate(predicted, annotated) >= 0.85


def test_classify_asv_genus(spark, cohort):
    genera = group_by_key(
        (row.id, row.genus)
        for row in cohort.rows("taxonomy_key")
        if row.genus is not None
    )
    labels = {
        genome_id: names[0]
        for genome_id, names in genera.items()
        if len(set(names)) == 1
    }
    training_genera = {
        labels.get(marker.genome_id)
        for marker in cohort.markers
        if marker.product == "16S_rRNA"
    } - {None}
    scored_hits = (
        hit
        for hit in cohort.rows("search_hits")
        if hit.bitscore is not None and math.isfinite(hit.bitscore)
    )
    hit_genus_by_asv = {}
    for asv, hits in group_by_key((hit.asv, hit) for hit in scored_hits).items():
        best_hit = min(
            hits, key=lambda hit: (-hit.bitscore, hit.accession, hit.hit_order)
        )
        if best_hit.pident >= 97 and labels.get(best_hit.accession) in training_genera:
            hit_genus_by_asv[asv] = labels[best_hit.accession]

    rows = to_tuples(sequences.classify_asv_genus(spark, cohort.path))
    expected = [
        (asv, hit_genus_by_asv.get(asv))
        for asv, sequence in cohort.asvs.items()
        if len(sequence or "") >= 50
    ]
    assert_same_rows([(asv, hit_genus) for asv, _, _, hit_genus in rows], expected)
    assert all(
        genus in (training_genera or {None}) and 0 <= confidence <= 1
        for _, genus, confidence, _ in rows
    )
    genus_matches = [
        genus == hit_genus for _, genus, _, hit_genus in rows if hit_genus is not None
    ]
    if len(genus_matches) >= 200:
        assert sum(genus_matches) >= 0.85 * len(genus_matches)
