"""Test every document operator and pipeline stage on nulls, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, replace

from commensa.llm.edit_response import compare_with_edits
from commensa.llm.fingerprints import add_fingerprints
from commensa.llm.language import train_language_filters
from commensa.llm.lexical_search import search_documents
from commensa.llm.near_duplicates import near_duplicate_groups
from commensa.llm.packing import assemble_sequences, pack_pieces
from commensa.llm.pseudo_likelihood import train_masked_model
from commensa.llm.quality import apply_quality_rules
from commensa.llm.queries import production_mixture
from commensa.llm.subword_classifier import train_quality_model
from commensa.llm.suffixes import remove_repeats
from commensa.llm.tokens import tokenize_into_pieces, load_word_vocabulary
from commensa.llm.toxicity import train_toxicity_model
from commensa.scratch import materialize
from corpus_pipeline import STAGES
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples

CONFLICTING_COLUMNS = "doc variant content host Kept score size copy run piece length signature _result a.b clean_text".split()
OPERATORS = {
    "toxicity": lambda docs: train_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).predict(docs),
    "pseudo-likelihood": lambda docs: train_masked_model(docs).score(docs),
    "language": lambda docs: train_language_filters(docs).predict(docs),
    "mixing": production_mixture,
    "quality": apply_quality_rules,
    "fingerprints": add_fingerprints,
    "packing": lambda docs: pack_pieces(
        tokenize_into_pieces(docs, load_word_vocabulary(), 4096)
    ).filter("piece = 0"),
    "suffixes": remove_repeats,
    "near-duplicates": near_duplicate_groups,
    "edits": compare_with_edits,
    "classifier": lambda docs: train_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    ).predict(docs),
}
# Columns expected to differ between duplicate rows: each copy has its own packing position and its own next row.
ROW_SPECIFIC_COLUMNS = {
    "sequence_id",
    "offset",
    "edited_sha256",
    "edited_fingerprint",
    "near_edited",
    "near_next",
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60),
        generate_text(0, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        None,
        generate_text(3, 40_000),
        "damaged",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, 20, None, None, -(2**63), 2**63 - 1]
    labels = [None, "a", "b"] * len(texts)
    df = make_documents(
        spark,
        texts,
        ids,
        sources=labels[: len(texts)],
        langs=labels[1 : len(texts) + 1],
    )
    # Simulate corrupt data by injecting invalid UTF-8 bytes.
    df = df.withColumn(
        "text", replace("text", lit("damaged"), lit(b"bad \xff\xc3").cast("string"))
    )
    df = df.union(df.filter("doc_id = 20")).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    return materialize(df if request.param == "odd" else df.limit(0))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_input_row(docs, name):
    result = materialize(OPERATORS[name](docs))

    assert_same_rows(result.select("doc_id"), docs.select("doc_id"))
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    nullable_columns = {
        *docs.columns,
        "clean_text",
        "kept_text",
        "pseudo_perplexity",
        "component_id",
    } - {"score", "size"}
    assert all(
        None not in row
        for row in to_tuples(result.select(*set(result.columns) - nullable_columns))
    )
    duplicate_counts = Counter(
        map(repr, to_tuples(result.filter("doc_id = 20").drop(*ROW_SPECIFIC_COLUMNS)))
    )
    assert all(n % 2 == 0 for n in duplicate_counts.values())


def test_search_accepts_any_row_as_query_and_document(docs):
    actual = to_tuples(
        search_documents(docs.withColumn("item_id", col("doc_id")), docs, k=1)
    )
    ids_with_terms = to_tuples(
        docs.filter(col("text").rlike(r"[\p{Alnum}\P{ASCII}]"))
        .select("doc_id")
        .distinct()
    )
    assert_same_rows(
        [(item_id, doc_id) for item_id, _, doc_id, _ in actual],
        [row * 2 for row in ids_with_terms],
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in STAGES[:-1]]
)
def test_stages_preserve_input_columns(spark, docs, stage):
    result = materialize(stage(spark, docs, "unused"))

    assert result.dtypes == docs.dtypes and result.isEmpty() == docs.isEmpty()
    assert {
        value
        for row in to_tuples(
            result.select([f"`{name}`" for name in CONFLICTING_COLUMNS])
        )
        for value in row
    } <= {"mine"}


def test_final_stage_packs_every_row(spark, docs):
    packed = STAGES[-1][1](spark, docs, "unused")
    assert_same_rows(
        packed.filter("piece = 0 AND sequence_id IS NOT NULL").select("doc_id"),
        docs.select("doc_id"),
    )
    assembled = assemble_sequences(
        packed.withColumns(dict.fromkeys(["pieces", "offsets"], lit("mine")))
    )
    assert_same_rows(assembled.select(explode("doc_ids")), packed.select("doc_id"))
