"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Sizes are measured in words. Sources and documents both stay in DataFrames, and documents are ranked with a
range-partitioned sort, so this scales to millions of sources and to skew where one source holds most of the corpus.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    least,
    left,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from commensa.llm.documents import (
    WHITE_SPACE,
    WORD_CHARACTER,
    join_results,
    count_words,
    document_key,
    alias_columns,
)
from commensa.scaling.joins import null_safe_lookup_join
from commensa.scaling.ranking import with_row_number, with_running_totals
from commensa.schemas import require_columns
from commensa.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_UNIFORM_BITS = 52


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get the ``default`` weight."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return sources.join(weights_df, "source", "left").fillna(
            {"weight": float(default)}
        )

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [asc_nulls_last("source")], "number")
        weights = lit([float(weight) for weight in cycle])
        return numbered.withColumn(
            "weight", weights[(col("number") - 1) % len(cycle)]
        ).drop("number")

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    scale: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``docs`` with each document's ``size``, its source's ``source_size`` and ``target``, and its allocation.

    ``copies`` is the number of whole copies of the document, and ``taken`` is the total number of words it contributes.

    A budget of ``scale`` times the corpus size is split across sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and any excess is redistributed among the other sources.

    Each document first gets as many whole copies as its source's target allows. The remaining words are sampled with
    inclusion probabilities proportional to ``priority``, capped at 1. The default priority is the square root of the
    document's size, so that a small sample does not depend on whether one long document is selected. Documents are
    ranked by the ratio of random odds to inclusion odds, and the sample size is fixed at the remaining word count. The
    document at the cutoff is included or excluded, whichever is closer to the target. It is truncated to fit only if
    the source would otherwise miss its target by more than the relative ``tolerance``, as one with few documents can.

    The random draw depends only on ``seed`` and the document, so reruns are deterministic. Null is treated as a regular
    source. Duplicate rows each count and are sampled together. Documents with no words or no positive priority get
    only whole copies.
    """
    require_columns(docs, ["doc_id", "text", "source"], "the documents")
    if scale < 0 or max_copies < 1:
        raise ValueError("scale must not be negative and max_copies must be at least 1")
    key = document_key("source")
    priority_col = (lit(None) if priority is None else priority).cast("double")
    units = (
        docs.select(
            *alias_columns(key),
            "source",
            count_words().alias("size"),
            priority_col.alias("priority"),
        )
        .groupBy(*key, "source", "size")
        .agg(
            F.sum("size").alias("words"),
            F.max(sqrt("size") if priority is None else "priority").alias("priority"),
        )
    )
    units = materialize(units, "sizes")
    sources = _compute_source_targets(units, weighting, scale, max_copies)
    sample = _sample_units(units, sources, seed, tolerance).select(*key, "drawn")

    def build_outputs(result: Column) -> dict[str, Column]:
        size = result["size"]
        whole_copies = result["whole_copies"]
        n_sampled = coalesce(result["drawn"], lit(0))
        copies = whole_copies + result["drawn"].eqNullSafe(size).cast("int")
        columns = {name: result[name] for name in ("size", "source_size", "target")}
        return columns | {"copies": copies, "taken": whole_copies * size + n_sampled}

    return join_results(
        docs,
        null_safe_lookup_join(units, sources, "source").join(sample, list(key), "left"),
        key,
        build_outputs,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mixture`` to one row per copy, with a zero-based index in ``copy``.

    ``taken_text`` holds the text of the copy. Partial copies are truncated after the last sampled word.
    """
    n_copies = col("copies") + (col("taken") > col("copies") * col("size")).cast("int")
    copies = plan.filter(n_copies > 0).withColumn(
        "copy", explode(sequence(lit(0), n_copies - 1))
    )
    word_end = lit(f"(?<={WORD_CHARACTER})(?={WHITE_SPACE})")
    n_words = col("taken") % col("size")
    suffix = element_at(split("text", word_end, (n_words + 1).cast("int")), -1)
    truncated_text = when(
        col("copy") == col("copies"), left("text", length("text") - length(suffix))
    )
    return copies.withColumn("taken_text", coalesce(truncated_text, "text"))


def _compute_source_targets(
    units: DataFrame, weighting: Weighting, scale: float, max_copies: int
) -> DataFrame:
    """Return each source's size and target, the ``whole_copies`` that fit the target, and the words still ``missing``."""
    sizes = materialize(
        units.groupBy("source").agg(F.sum("words").alias("source_size")), "sources"
    )
    weighted = materialize(
        weighting(sizes).withColumn("cap", max_copies * col("source_size")), "weights"
    )
    has_weight = col("weight") > 0
    excess = weighted.agg(
        F.sum(when(has_weight, col("cap"))) - scale * F.sum("source_size")
    ).first()[0]
    level = _solve_water_filling(
        weighted.filter(has_weight).withColumn("excess", lit(excess or 0.0)), []
    ).first()["level"]

    target = when(has_weight, least("cap", (level or 0.0) * col("weight"))).otherwise(
        0.0
    )
    whole_copies = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast(
        "int"
    )
    columns = {
        "target": target,
        "whole_copies": whole_copies,
        "missing": target - whole_copies * col("source_size"),
    }
    return materialize(
        weighted.select("source", "source_size", *alias_columns(columns)), "targets"
    )


def _sample_units(
    units: DataFrame, sources: DataFrame, seed: int, tolerance: float
) -> DataFrame:
    """Return the sampled units, with the number of words sampled from each of their rows in ``drawn``."""
    eligible = units.filter(
        (col("words") > 0) & (col("priority") > 0) & (col("priority") < float("inf"))
    )
    deficits = sources.filter(col("missing") > 0).select("source", "missing", "target")
    capacities = eligible.groupBy("source", "priority").agg(F.sum("words").alias("cap"))
    supply = null_safe_lookup_join(
        capacities.groupBy("source").agg(F.sum("cap").alias("supply")),
        deficits,
        "source",
        "inner",
    )
    capacities = null_safe_lookup_join(
        capacities, supply, "source", "inner"
    ).withColumns(
        {
            "weight": col("priority") * col("cap"),
            "excess": col("supply") - col("missing"),
        }
    )
    levels = materialize(
        null_safe_lookup_join(
            _solve_water_filling(capacities, ["source"]), deficits, "source"
        ),
        "levels",
    )

    inclusion_prob = least(lit(1.0), col("level") * col("priority"))
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc", "variant"), 64 - _UNIFORM_BITS
    )
    uniform = (hash_bits + 0.5) / 2**_UNIFORM_BITS
    ranked = null_safe_lookup_join(eligible, levels, "source", "inner").withColumn(
        "odds_ratio",
        try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob),
    )
    order = [asc_nulls_last("odds_ratio"), "doc", "variant"]
    ranked = with_running_totals(
        ranked.drop("priority", "level"), "source", order, words_so_far="words"
    )

    words, size = col("words"), col("size")
    remaining = col("missing") - (col("words_so_far") - words)
    must_truncate = least(remaining, words - remaining) > tolerance * col("target")
    n_sampled = when(
        must_truncate, F.round(remaining * size / words).cast("long")
    ).when(remaining > words / 2, size)
    return ranked.withColumn("drawn", n_sampled).filter(col("drawn") > 0)


def _solve_water_filling(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find each group's ``level`` at which ``min(cap, level * weight)`` sums to the total cap minus ``excess``.

    The rows that stay below their cap are those with the highest ``cap / weight``. Each candidate count of such rows
    gives a lower bound on the level, and the correct count gives it exactly, so the maximum is the solution.
    """
    cap_ratio_desc = [(col("cap") / col("weight")).desc()]
    cumulative = with_running_totals(
        df, keys, cap_ratio_desc, caps="cap", weights="weight"
    )
    return cumulative.groupBy(*keys).agg(
        F.max((col("caps") - col("excess")) / col("weights")).alias("level")
    )
