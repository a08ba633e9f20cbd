from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from regionmart.llm.frames import materialise
from regionmart.llm.tables import SCHEMAS, read_corpus_table
from regionmart.operators.columns import to_nullable_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import add_table_file, build_arrow_table


def write_data_folder(data_dir, documents=(), labels=()) -> str:
    for name, rows in (("documents", documents), ("labels", labels)):
        add_table_file(data_dir, name, build_arrow_table(SCHEMAS[name], rows))
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    # `zorgle` is a synthetic toxic term used only for testing.
    texts = {i: generate_text(i, 120) + " zorgle" * (i % 10 == 0) for i in range(400)}
    texts |= {
        500: texts[1].replace(" ", "\n"),
        501: replace_words(texts[2], 1, 1),
        502: generate_text(0, 50_000),
    }
    texts |= {600 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [(i, text, "en", "hot" if i % 4 else None) for i, text in texts.items()]
    rows += [rows[3], (None, generate_text(700, 20)), (None, "zorgle")]
    data_dir = write_data_folder(
        tmp_path, rows, [(i, None, int(i % 10 == 0)) for i in range(300)]
    )

    docs = read_corpus_table(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, stage in STAGES:
        assert docs.schema == to_nullable_schema(SCHEMAS["documents"])
        conflicting_df = with_conflicting_columns(
            docs, "kept score predicted tokens topic sampled key text_key tier"
        )
        docs = materialise(stage(spark, conflicting_df, data_dir))
        rows_by_stage[name] = docs.collect()

    ids = {
        name: sorted(str(row.doc_id) for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    non_toxic_ids = {str(i) for i in texts if i % 10 or i >= 500} | {"None"}
    assert ids["toxicity"] == sorted([*non_toxic_ids, "3"])
    assert ids["exact_dedup"] == sorted(non_toxic_ids - {"500", "601", "603"})
    assert ids["ngram_jaccard_join"] == sorted(
        non_toxic_ids - {"500", "601", "603", "501"}
    )
    assert set(ids["source_mixing"]) < set(ids["ngram_jaccard_join"])
    assert len(ids["source_mixing"]) == pytest.approx(
        0.55 * len(non_toxic_ids), rel=0.2
    )
    assert set(ids["packing"]) == set(ids["source_mixing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_data_folder(tmp_path)).collect() == []
