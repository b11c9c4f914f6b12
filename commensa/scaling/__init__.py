"""Joins, rankings and graph operations that handle data skew caused by hot keys.

Cohorts are skewed by design: the pooled control appears in every batch, a few ASVs appear in every sample, and
a conserved region of the marker gene appears in every genome.
"""
