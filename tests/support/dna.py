"""Random DNA generators and reference implementations of the sequence algorithms."""

import re
from collections import defaultdict

import numpy as np

_BASE_PAIRS = dict(zip("ACRKBD", "TGYMVH"))
_COMPLEMENT = str.maketrans(_BASE_PAIRS | {b: a for a, b in _BASE_PAIRS.items()})


def random_bases(rng, length):
    return "".join(rng.choices("ACGT", k=length))


def with_substitutions(rng, sequence, n_substitutions):
    bases = list(sequence)
    for pos in rng.sample(range(len(bases)), n_substitutions):
        bases[pos] = rng.choice("ACGT".replace(bases[pos], ""))
    return "".join(bases)


def with_indels(rng, sequence, n_indels):
    for _ in range(n_indels):
        pos = rng.randrange(len(sequence))
        length = rng.randint(1, 3)
        is_insertion = rng.random() < 0.5
        suffix = (
            random_bases(rng, length) + sequence[pos:]
            if is_insertion
            else sequence[pos + length :]
        )
        sequence = sequence[:pos] + suffix
    return sequence


def other_strand(sequence):
    return sequence.translate(_COMPLEMENT)[::-1]


def normalize_bases(sequence):
    return re.sub("[^ACGTacgt]", "N", sequence).upper()


def get_strands(sequence):
    return ("+", normalize_bases(sequence)), (
        "-",
        other_strand(normalize_bases(sequence)),
    )


def words(sequence, k=28):
    sequence = normalize_bases(sequence)
    kmers = ((i, sequence[i : i + k]) for i in range(len(sequence) - k + 1))
    return [(i, kmer) for i, kmer in kmers if "N" not in kmer]


def best_ungapped_alignment(query, marker, offset):
    """Return the best ungapped alignment's score, length and matches. Break ties by earliest end, then shortest length."""
    best = current = (0, 0, 0)
    for q, m in zip(query[max(-offset, 0) :], marker[max(offset, 0) :]):
        score, length, matches = current if current[0] > 0 else (0, 0, 0)
        current = (
            (score + 1, length + 1, matches + 1)
            if q == m != "N"
            else (score - 2, length + 1, matches)
        )
        best = current if current[0] > best[0] else best
    return best


def local_alignment_score(query, marker):
    """Compute the full-matrix Smith-Waterman score with +1 per match, -2 per mismatch and -2.5 per gap position."""
    marker_bases = np.array(list(marker))
    gap_costs = 2.5 * np.arange(len(marker) + 1)
    base_scores = {
        base: np.where((marker_bases == base) & (base != "N"), 1, -2)
        for base in set(query)
    }
    row, best = np.zeros(len(marker) + 1), 0.0
    for base in query:
        row[1:] = np.maximum(np.maximum(row[:-1] + base_scores[base], row[1:] - 2.5), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = max(best, row.max())
    return best


def local_alignment(query, marker):
    """Return the best local alignment's score, length and matches, computed cell by cell.

    Break ties by fewest gaps, then fewest mismatches.
    """
    empty = best = (0, 0, 0, 0)
    row = [empty] * (len(marker) + 1)
    for q in query:
        prev_row, row = row, [empty]
        for m, (score, neg_gaps, neg_mismatches, matches), up in zip(
            marker, prev_row, prev_row[1:]
        ):
            diagonal = (
                (score + 1, neg_gaps, neg_mismatches, matches + 1)
                if q == m != "N"
                else (score - 2, neg_gaps, neg_mismatches - 1, matches)
            )
            score, neg_gaps, neg_mismatches, matches = max(up, row[-1])
            row.append(
                max(
                    empty,
                    diagonal,
                    (score - 2.5, neg_gaps - 1, neg_mismatches, matches),
                )
            )
        best = max(best, *row)
    score, neg_gaps, neg_mismatches, matches = best
    return score, matches - neg_gaps - neg_mismatches, matches


class SeededSearch:
    """Seed-and-extend search backed by an in-memory k-mer index."""

    def __init__(self, markers):
        self.markers = defaultdict(list)
        self.places = defaultdict(list)
        for marker in markers:
            self.markers[normalize_bases(marker.sequence)].append(marker)
        for sequence in self.markers:
            for pos, kmer in words(sequence):
                self.places[kmer].append((sequence, pos))

    def diagonals(self, query):
        return {
            (strand, bases, sequence, marker_pos - query_pos)
            for strand, bases in get_strands(query or "")
            for query_pos, kmer in words(bases)
            for sequence, marker_pos in self.places.get(kmer, ())
        }

    def hits(self, query):
        """Return ungapped hits as ``(marker, strand, score, length, matches)``, sorted by descending score."""
        alignments = defaultdict(list)
        for strand, bases, sequence, offset in self.diagonals(query):
            alignment = best_ungapped_alignment(bases, sequence, offset)
            alignments[sequence].append((-alignment[0], strand, offset, alignment))
        hits = []
        for sequence, candidates in alignments.items():
            _, strand, _, alignment = min(candidates)
            hits += [(marker, strand, *alignment) for marker in self.markers[sequence]]
        return sorted(hits, key=lambda hit: (-hit[2], hit[0]))

    def gapped_hits(self, query, align=local_alignment):
        """Like ``hits``, but align with gaps against the full sequence of each marker sharing a k-mer with the query."""
        best = {}
        for strand, bases, sequence in sorted(
            {diagonal[:3] for diagonal in self.diagonals(query)}
        ):
            alignment = strand, *align(bases, sequence)
            best[sequence] = max(
                best.get(sequence, alignment), alignment, key=lambda hit: hit[1]
            )
        hits = [
            (marker, *alignment)
            for sequence, alignment in best.items()
            for marker in self.markers[sequence]
        ]
        return sorted(hits, key=lambda hit: (-hit[2], hit[0]))


def hamming_clusters(sequences):
    """Map each ID to the lowest ID in its single-linkage cluster, linking sequences within 3% Hamming distance."""
    ids_by_length = defaultdict(list)
    cluster_by_id = {}
    for seq_id in sorted(sequences):
        ids_by_length[len(sequences[seq_id] or "")].append(seq_id)
    for length, seq_ids in ids_by_length.items():
        bases = np.array(
            [
                list(normalize_bases(sequences[seq_id] or "").encode())
                for seq_id in seq_ids
            ],
            np.uint8,
        )
        unvisited = np.ones(len(seq_ids), bool)
        for root, seq_id in enumerate(seq_ids):
            queue = [root] if unvisited[root] else []
            unvisited[root] = False
            for node in queue:
                cluster_by_id[seq_ids[node]] = seq_id
                distances = ((bases != bases[node]) | (bases[node] == ord("N"))).sum(
                    axis=1
                )
                neighbors = np.flatnonzero(
                    unvisited & (100 * distances <= 3 * length) & (length > 0)
                )
                unvisited[neighbors] = False
                queue.extend(neighbors)
    return cluster_by_id


def classify_chimeras(
    reads, trusted, min_variant_pident=95, min_segment_pident=97, min_segment_length=28
):
    """Return ``(asv, status, cut)`` per read by testing every breakpoint against every trusted sequence."""
    parents = [reads.get(asv) or "" for asv in trusted]
    width = max((len(read or "") for read in reads.values()), default=0)
    rows = [
        list(normalize_bases(parent).ljust(width, "N").replace("N", "-").encode())
        for parent in ["", *parents]
    ]
    parent_bases = np.array(rows, np.uint8)
    results = []
    for asv, read in reads.items():
        status, breakpoints, n = (
            "trusted" if asv in trusted else "unexplained",
            [],
            len(read or ""),
        )
        if asv not in trusted and read:
            matches = np.cumsum(
                parent_bases[:, :n] == list(normalize_bases(read).encode()), axis=1
            )
            prefix_scores, suffix_scores = 100 * matches.max(axis=0), 100 * (
                matches[:, -1:] - matches
            ).max(axis=0)
            breakpoints = [
                i
                for i in range(min_segment_length, n - min_segment_length + 1)
                if prefix_scores[i - 1] >= min_segment_pident * i
            ]
            breakpoints = [
                i
                for i in breakpoints
                if suffix_scores[i - 1] >= min_segment_pident * (n - i)
            ]
            status = (
                "variant"
                if prefix_scores[-1] >= min_variant_pident * n
                else "chimera" if breakpoints else status
            )
        results.append((asv, status, breakpoints[0] if status == "chimera" else None))
    return results
