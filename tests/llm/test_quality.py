"""Test text counts against a pure Python reference, and boilerplate line removal on synthetic sites."""

import random
import re
from collections import Counter

from commensa.llm.quality import COUNT_COLUMNS, QualityThresholds, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_text_counts,
    make_documents,
    generate_text,
)
from tests.support.compare import assert_same_rows, group_by_key, to_tuples


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "<>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "a-very-long-word-indeed",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + [generate_text(0, 200_000)]
    )
    result_df = apply_quality_rules(make_documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        result_df,
        [(doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_value_at_threshold_passes(spark):
    repeated_text = generate_text(0, 15) + " " + generate_text(0, 15)
    texts = [
        generate_text(1, 50),
        generate_text(2, 49),
        f"{repeated_text} {generate_text(3, 30)}",
        f"{repeated_text} {generate_text(4, 29)}",
        None,
    ]
    result_df = (
        apply_quality_rules(make_documents(spark, texts))
        .orderBy("doc_id")
        .select("base_failed", "kept")
    )
    assert to_tuples(result_df) == [
        (False, True),
        (True, False),
        (False, True),
        (True, False),
        (True, False),
    ]


def test_removes_lines_repeated_within_same_host(spark):
    menu = generate_text("menu", 60)
    duplicate_page = generate_text("copied", 60)
    pages = [
        (
            f"Page {n}  of the SITE\n{generate_text(n, 80)}\n\npage {n + 1} of the site",
            None,
        )
        for n in range(5)
    ]
    pages += [(f"{menu}\n{generate_text(n, 59 + n)}", "shop") for n in range(5)]
    pages += [(f"{menu}\n{generate_text(n, 5)}", "blog") for n in range(4)] + [
        (duplicate_page, "blog")
    ] * 20
    texts, sources = map(list, zip(*pages))

    result_df = apply_quality_rules(make_documents(spark, texts, sources=sources))

    expected = [(generate_text(n, 80) + "\n", 2, True) for n in range(5)] + [
        (generate_text(n, 59 + n), 1, n > 0) for n in range(5)
    ]
    expected += [(text, 0, True) for text in texts[10:]]
    assert (
        to_tuples(
            result_df.orderBy("doc_id").select("clean_text", "n_removed_lines", "kept")
        )
        == expected
    )


def test_line_removal_on_large_host_requires_exceeding_max_line_share(spark):
    texts = [
        f"{'rare' if n < 10 else 'common'}\n{generate_text(n, 60)}" for n in range(100)
    ]
    result_df = apply_quality_rules(
        make_documents(spark, texts), QualityThresholds(max_line_share=0.1)
    )
    assert (
        to_tuples(result_df.orderBy("doc_id").select("n_removed_words"))
        == [(0,)] * 10 + [(1,)] * 90
    )


def test_boilerplate_removal_matches_python_reference(spark):
    rng = random.Random(1)
    thresholds = QualityThresholds(
        min_words=5, max_repeat_percent=100, max_line_share=0.06
    )
    lines = [
        *(generate_text(n, 1 + n % 9) for n in range(150)),
        "",
        "Page 1 of 2",
        "page  7 of 9 ",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(250)] * 2
    hosts = rng.choices(["a", "b", None], [6, 2, 1], k=250) * 2

    def normalize_line(line):
        return re.sub(r"\d", "0", " ".join(line.lower().split()))

    pages_by_host = group_by_key(set(zip(hosts, texts)))
    expected = []
    doc_frequency = Counter(
        (h, line)
        for h in pages_by_host
        for text in pages_by_host[h]
        for line in set(map(normalize_line, text.split("\n")))
    )
    for host, text in zip(hosts, texts):
        max_frequency = max(4, 0.06 * len(pages_by_host[host]))
        clean_text = "\n".join(
            line
            for line in text.split("\n")
            if not line or doc_frequency[host, normalize_line(line)] <= max_frequency
        )
        expected.append(
            (
                clean_text,
                len(text.split()) >= 5
                and 2 * len(clean_text.split()) >= len(text.split()),
            )
        )

    result_df = apply_quality_rules(
        make_documents(spark, texts, sources=hosts), thresholds
    )

    assert (
        to_tuples(result_df.orderBy("doc_id").select("clean_text", "kept")) == expected
    )
    assert 0.1 < sum(is_kept for _, is_kept in expected) / len(expected) < 0.9
