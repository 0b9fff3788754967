import random

import pytest

import corpus_pipeline
from reqsieve.llm.frames import stage
from reqsieve.llm.queries import SCHEMAS, read_table
from tests.llm.support import (
    create_df,
    edge_case_documents,
    generate_text,
    add_clashing_columns,
)
from tests.llm.test_jaccard_join import brute_force
from tests.support.tables import collect_records


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    story = generate_text(rng, 200)
    footer = generate_text(rng, 10)
    rows = [
        (n, generate_text(rng, 40, lang), lang, f"site{n % 3}", 0)
        for n, lang in enumerate(["en", "de"] * 30, 100)
    ]
    injected_texts = [
        f"{story}\n{footer}",
        f"{story}\n{footer}",
        f"two more {story}",
        f"{generate_text(rng, 40)}\n{footer}",
        "12 34",
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(injected_texts), *edge_case_documents()]
    ]
    docs = create_df(spark, rows, SCHEMAS["documents"])
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = stage(transform(spark, add_clashing_columns(docs, "kept"), "unused"))
        outputs[name] = collect_records(docs)

    def get_ids_without_source(name: str) -> list:
        return sorted(
            (row.doc_id for row in outputs[name] if row.source is None), key=str
        )

    # A single letter, as in document 9,003, is too little evidence to outweigh the corpus's prior.
    assert get_ids_without_source("language_id") == [
        0,
        1,
        2,
        3,
        9_003,
        9_005,
        9_100,
        9_100,
        9_100,
        None,
    ]
    assert get_ids_without_source("line_dedup") == [
        0,
        2,
        3,
        9_003,
        9_005,
        9_100,
        9_100,
        9_100,
        None,
    ]
    assert get_ids_without_source("jaccard_join") == [
        0,
        3,
        9_003,
        9_005,
        9_100,
        9_100,
        None,
    ]
    assert len(outputs["jaccard_join"]) == 60 + 7
    assert [row.doc_id for row in outputs["jaccard_join"] if footer in row.text] == [0]
    assert all(
        row.lang and row.n_chars == len(row.text) for row in outputs["jaccard_join"]
    )
    assert all(row in outputs["jaccard_join"] for row in outputs["source_mix"])
    assert (
        len(outputs["sentencepiece"])
        == len(outputs["source_mix"])
        > len({row.doc_id for row in outputs["source_mix"]})
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in outputs["sentencepiece"]
    )
    sorted_rows = sorted(outputs["sentencepiece"], key=lambda row: row.position)
    assert [row.doc_id for row in sorted_rows] == [
        row.doc_id for row in outputs["source_mix"]
    ]


def test_near_duplicates_are_still_removed_after_line_dedup(spark, sample):
    docs = read_table(spark, sample.dir, "documents")
    line_deduped_df = stage(
        corpus_pipeline.drop_repeated_lines(spark, docs, sample.dir)
    )
    kept_ids = {
        row.doc_id
        for row in collect_records(
            corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, sample.dir)
        )
    }
    representative_ids = {
        class_id
        for _, class_id, _ in brute_force(
            [(doc.doc_id, doc.text) for doc in sample.documents]
        )
    }
    line_deduped_ids = {row.doc_id for row in collect_records(line_deduped_df)}
    assert kept_ids == line_deduped_ids & representative_ids != line_deduped_ids


@pytest.mark.parametrize(
    ("name", "n_kept"), [("line_dedup", 8), ("jaccard_join", 8), ("sentencepiece", 12)]
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, name, n_kept):
    docs = create_df(
        spark,
        [(*row, None, None, None) for row in edge_case_documents()],
        SCHEMAS["documents"],
    )
    assert (
        len(
            collect_records(
                dict(corpus_pipeline.STAGES)[name](
                    spark, add_clashing_columns(docs), "unused"
                )
            )
        )
        == n_kept
    )


def test_source_mix_leaves_edge_case_rows_unchanged(spark):
    docs = create_df(
        spark,
        [(*row, None, None, None) for row in edge_case_documents()],
        SCHEMAS["documents"],
    )
    mixed = {
        (row.doc_id, row.text)
        for row in collect_records(
            corpus_pipeline.mix_to_target_weights(spark, docs, "unused")
        )
    }
    assert mixed and mixed <= set(edge_case_documents())


def test_untagged_corpus_is_kept_with_warning(spark, reports):
    docs = create_df(
        spark,
        [(1, "some words", None, None, 10), (2, None, None, None, 0)],
        SCHEMAS["documents"],
    )
    assert [
        row.doc_id
        for row in collect_records(
            corpus_pipeline.keep_known_languages(spark, docs, "unused")
        )
    ] == [1]
    assert "no document is tagged" in reports.text


def test_empty_input_returns_no_rows(spark, folder):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{folder.dir}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, folder.dir)
    assert result.isEmpty() and "ids" in result.columns
