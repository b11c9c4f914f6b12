"""Five-stage pipeline of ``commensa.llm`` operators that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. All stages except the last preserve the input schema
and update ``n_chars`` when the text changes. Extra columns pass through unchanged, regardless of their names.
Nulls, ties and duplicate rows are handled as documented by each stage's operator. Empty input yields empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from commensa.llm.minhash import MinHash
from commensa.llm.mixing import explode_copies
from commensa.llm.near_duplicates import drop_near_duplicates
from commensa.llm.packing import SEQUENCE_LENGTH, pack_pieces
from commensa.llm.quality import apply_quality_rules
from commensa.llm.queries import production_mixture
from commensa.llm.suffixes import remove_repeats
from commensa.llm.tokens import tokenize_into_pieces, load_word_vocabulary
from commensa.scratch import materialize_with_cleanup
from commensa.sources.tables import cohort_table

_REQUIRED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and low-content documents, and strip boilerplate from the rest."""
    return _transform_preserving_columns(
        docs,
        lambda df: _with_text(apply_quality_rules(df).filter("kept"), "clean_text"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (five-word shingle similarity >= 80%), keeping the first per group."""
    return _transform_preserving_columns(
        docs,
        lambda df: drop_near_duplicates(df, MinHash(shingle_words=5, threshold=0.8)),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, and drop documents that become empty as a result."""
    should_keep = (size("removed_spans") == 0) | (col("kept_text") != "")
    return _transform_preserving_columns(
        docs,
        lambda df: _with_text(
            remove_repeats(df, min_length=100).filter(should_keep), "kept_text"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the production mixture. Copies keep the original ID.

    If a source is so small that sampling whole documents would miss its target by over 1%, one copy is truncated.
    """
    return _transform_preserving_columns(
        docs,
        lambda df: _with_text(explode_copies(production_mixture(df)), "taken_text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including copies, into pieces with token ``ids`` and a position in a training sequence."""
    pieces = tokenize_into_pieces(docs, load_word_vocabulary(), SEQUENCE_LENGTH)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = cohort_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with extra columns temporarily renamed so that its output cannot overwrite them."""
    aliases = [
        name if name in _REQUIRED_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _with_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    columns = {"text": col(new_text_col)}
    if "n_chars" in docs.columns:
        n_chars = length(new_text_col).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col(new_text_col) != col("text"), n_chars).otherwise(
            col("n_chars")
        )
    return docs.withColumns(columns)
