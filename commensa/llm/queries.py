"""Corpus queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, sha2, size, try_sum

from commensa.llm.chat import format_conversations
from commensa.llm.edit_response import compare_with_edits
from commensa.llm.language import train_language_filters
from commensa.llm.lexical_search import Bm25, search_documents
from commensa.llm.minhash import MinHash
from commensa.llm.mixing import cycling_weights, plan_mixture
from commensa.llm.near_duplicates import near_duplicate_groups
from commensa.llm.packing import SEQUENCE_LENGTH, pack_pieces
from commensa.llm.pseudo_likelihood import train_masked_model
from commensa.llm.quality import COUNT_COLUMNS, apply_quality_rules
from commensa.llm.quantization import train_quantizer
from commensa.llm.subword_classifier import train_quality_model
from commensa.llm.suffixes import remove_repeats
from commensa.llm.tokens import tokenize_into_pieces, load_word_vocabulary
from commensa.llm.toxicity import train_toxicity_model
from commensa.scaling.joins import with_group_aggregates
from commensa.scratch import materialize
from commensa.sources.tables import cohort_table, read_cohort_tables

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3


def is_held_out(fold: int = 2, n_folds: int = 4) -> Column:
    """Return whether ``doc_id`` hashes to the ``fold`` excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def production_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture with source weights cycling through 5, 2 and 1, a 150% word budget and at most two copies."""
    return plan_mixture(docs, cycling_weights([5, 2, 1]), scale=1.5, max_copies=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training folds and score every document."""
    docs, labels = read_cohort_tables(spark, data_dir, "documents", "labels")
    predictions = train_toxicity_model(docs, labels.filter(~is_held_out())).predict(
        docs, TOXICITY_THRESHOLD
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a masked language model trained on the whole corpus."""
    docs = cohort_table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs)


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each conversation's roles and format it as messages and as training text."""
    return format_conversations(cohort_table(spark, data_dir, "conversations"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language classifier on the training folds and predict the language of every document."""
    docs = cohort_table(spark, data_dir, "documents")
    predictions = train_language_filters(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mixture takes from each document."""
    mixture_plan = production_mixture(cohort_table(spark, data_dir, "documents"))
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts and whether it passes the quality rules."""
    rule_results = apply_quality_rules(cohort_table(spark, data_dir, "documents"))
    return rule_results.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and to the next document."""
    return compare_with_edits(cohort_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes and return removal counts and a digest of the remaining bytes."""
    return remove_repeats(
        cohort_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        cohort_table(spark, data_dir, "documents"),
        load_word_vocabulary(),
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        cohort_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 16 bytes and add its error, its label's total error and the codebook digest."""
    vectors = cohort_table(spark, data_dir, "embeddings")
    quantizer = train_quantizer(
        vectors, n_parts=16, n_entries=64, n_iterations=2, scale=256
    )
    encoded = materialize(
        quantizer.encode(vectors).select("vec_id", "label", "code", "error"), "codes"
    )
    return with_group_aggregates(encoded, "label", label_error=try_sum("error")).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(quantizer.digest()).alias("codebooks_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item, to find possible test set contamination."""
    benchmark_items, docs = read_cohort_tables(
        spark, data_dir, "benchmark", "documents"
    )
    return search_documents(
        benchmark_items, docs, k=10, scoring=Bm25(k1_tenths=8, b_percent=90)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training folds and score every document."""
    docs, labels = read_cohort_tables(spark, data_dir, "documents", "labels")
    held_out = is_held_out(fold=0, n_folds=5)
    predictions = train_quality_model(docs, labels.filter(~held_out)).predict(
        docs, QUALITY_THRESHOLD
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
