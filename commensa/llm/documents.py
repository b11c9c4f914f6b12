"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
)

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MAX_DOC_ID = 2**63 - 1

Key = Mapping[str, Column]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def valid_utf8_text(text: Column | str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(text_or_empty(text))


def count_words(text: Column | str = "text") -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(f"{WORD_CHARACTER}+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(*extra_cols: Column | str) -> dict[str, Column]:
    """Build a composite document key: ``doc`` is the non-null id, and ``variant`` distinguishes rows that share an id.

    Rows with the same id are treated as one document if their text and ``extra_cols`` match.
    """
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)),
        "variant": F.hash(text_or_empty(), *extra_cols),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in ``columns``."""
    return [column.alias(name) for name, column in columns.items()]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    join_key: Key,
    build_outputs: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to ``docs`` and add the columns returned by ``build_outputs``.

    ``results`` must have at most one row per ``join_key``. ``build_outputs`` receives a struct of that row's non-key
    columns, or null if there is no match. Temporary column names are chosen to avoid collisions with ``docs``.
    """
    result_col = "_result"
    while any(name.lower().startswith(result_col) for name in docs.columns):
        result_col += "_"
    key_aliases = {name: f"{result_col}_{name}" for name in join_key}
    keyed_df = docs.withColumns(
        {key_aliases[name]: value for name, value in join_key.items()}
    )
    packed_df = results.select(
        *(col(name).alias(key_aliases[name]) for name in join_key),
        struct(*(name for name in results.columns if name not in join_key)).alias(
            result_col
        ),
    )
    joined_df = keyed_df.join(packed_df, list(key_aliases.values()), how)
    return joined_df.withColumns(build_outputs(col(result_col))).drop(
        result_col, *key_aliases.values()
    )
