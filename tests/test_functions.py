"""Test column expressions on edge cases and NumPy kernels against reference implementations."""

import random
from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col
from commensa.functions.dates import utc_date
from commensa.functions.dna import plain_bases, reverse_complement
from commensa.functions.numbers import (
    is_finite_above,
    parse_double,
    parse_whole,
    plain_decimal,
    short_scientific,
)
from commensa.functions.sketches import sketch_genome, sketch_similarity
from commensa.functions.text import comparable_name
from tests.support import dna
from tests.support.compare import create_df, to_tuples, with_settings

CASES = {
    "parse_double": (
        parse_double,
        "string",
        {
            "1e-04": 1e-4,
            " .5 ": 0.5,
            "-Inf": -inf,
            "NaN": None,
            "1d": None,
            "0x1p3": None,
            "": None,
            None: None,
        },
    ),
    "parse_whole": (
        parse_whole,
        "string",
        {
            "007": 7,
            "1e+05": 100_000,
            "-2.0": -2,
            "9007199254740993.0": 2**53 + 1,
            "1.5": None,
            "1e30": None,
            "x": None,
        },
    ),
    "plain_decimal": (
        plain_decimal,
        "double",
        {
            100.0: "100",
            96.5: "96.5",
            0.0: "0",
            100 / 3: "33.3333333333333",
            -1e-7: "-0.0000001",
            1e16: "1" + "0" * 16,
        },
    ),
    "short_scientific": (
        short_scientific,
        "double",
        {4.2349e-132: "4.23e-132", 25.0: "2.5e1", 0.0: "0.0"},
    ),
    "is_finite_above": (
        lambda _: is_finite_above("x"),
        "double",
        {1e-300: True, 0.0: False, nan: False, inf: False},
    ),
    "comparable_name": (
        comparable_name,
        "string",
        {" [Alpha]_\t\N{NO-BREAK SPACE}UNUS ": "alpha unus", "É\n": "É\n"},
    ),
    "reverse_complement": (
        reverse_complement,
        "string",
        {"AACGRKBDSWN": "NWSHVMYCGTT", "": ""},
    ),
    "plain_bases": (plain_bases, "string", {"acGT": "ACGT", "Rß \U0001f9a0": "NNNN"}),
    "utc_date": (
        utc_date,
        "timestamp",
        {datetime(2024, 3, 31, 23, 59, tzinfo=UTC): date(2024, 3, 31), None: None},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression_handles_edge_cases(spark, name, ansi):
    expression, input_type, cases = CASES[name]
    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = create_df(spark, f"x {input_type}", zip(cases)).select(
            expression(col("x"))
        )
        assert [value for (value,) in to_tuples(result_df)] == list(cases.values())


def test_sketch_similarity_is_exact_for_few_kmers_and_strand_independent(spark):
    bases = dna.random_bases(random.Random(3), 120)
    rows = [
        (bases, dna.other_strand(bases)),
        (bases, bases[:70]),
        (bases[:21], bases[:21] + "N" + bases[30:51]),
    ]
    sketch_a, sketch_b = (
        sketch_genome(col(name).cast("binary"), 21)["sketch"] for name in "ab"
    )

    similarities = to_tuples(
        create_df(spark, "a string, b string", rows).select(
            sketch_similarity(sketch_a, sketch_b)
        )
    )

    assert similarities == [(1.0,), (0.5,), (0.5,)]
