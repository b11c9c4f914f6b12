"""End-to-end test that verifies the output of every pipeline stage on a synthetic corpus."""

from collections import Counter

from commensa.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    assert_gapless,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows, to_tuples


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(12)]
    passage = generate_text("passage", 60)
    texts = [f"{text}\nAll rights reserved" for text in clean_texts] + [
        "too short",
        "again and " * 40,
    ]
    texts += [
        clean_texts[0],
        apply_random_edits(0, clean_texts[1], 1),
        f"{generate_text(20, 80)}<{passage}>",
        f"{generate_text(21, 80)}[{passage}]",
    ]
    docs = make_documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []
    for _, stage in STAGES:
        stage_outputs.append(docs := materialize(stage(spark, docs, str(tmp_path))))

    filtered, deduplicated, trimmed = (
        dict(to_tuples(df.select("doc_id", "text"))) for df in stage_outputs[:3]
    )
    assert filtered == dict(enumerate(clean_texts)) | {
        doc_id: texts[doc_id] for doc_id in range(14, 18)
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (14, 15)
    }
    assert trimmed == deduplicated | {17: f"{generate_text(21, 80)}[]"}
    mixed = to_tuples(stage_outputs[3].select("doc_id", "text", "n_chars"))
    assert set(mixed) == {(doc_id, text, len(text)) for doc_id, text in trimmed.items()}
    assert set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(
        stage_outputs[4].select("doc_id"), stage_outputs[3].select("doc_id")
    )
    assert_gapless(
        to_tuples(stage_outputs[4].select("sequence_id", "offset", "length")), 4096
    )
    assert_same_rows(run(spark, str(tmp_path)), stage_outputs[4])
