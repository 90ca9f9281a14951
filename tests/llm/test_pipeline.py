import pytest

import corpus_pipeline
from tallyworks.llm.pieces import PieceModel, decode
from tallyworks.runtime import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    generate_text,
    records,
    with_conflicting_columns,
    apply_random_edits,
)


def ids(docs):
    return sorted(doc_id for (doc_id,) in docs.select("doc_id").collect())


def run_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        yield docs


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark, documents):
    clean_rows = [
        (
            doc_id,
            generate_text(40 if doc_id else 3000, doc_id, lang),
            lang,
            "web" if doc_id % 10 else "books",
        )
        for doc_id, lang in enumerate(["north", "south"] * 200)
    ]
    dirty_rows = [
        (500, "1 + 2"),
        (501, None),
        (-1, clean_rows[2][1].upper()),
        (502, apply_random_edits(clean_rows[0][1], 1, 0)),
    ]
    docs = documents([*clean_rows, *dirty_rows])
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(spark, docs)

    assert all(
        result.schema == docs.schema
        for result in (lang_filtered, exact_deduped, near_deduped, mixed)
    )
    assert ids(lang_filtered) == [-1, *range(400), 502]
    assert ids(exact_deduped) == [*range(400), 502]
    assert ids(near_deduped) == list(range(400))
    assert mixed.filter("source = 'books'").count() / mixed.count() > 0.12

    text_by_id = {doc_id: text for doc_id, text, *_ in clean_rows}
    assert ids(encoded) == sorted(ids(mixed) * 3)
    decoded = records(
        encoded.select("doc_id", decode("ids", PieceModel.load()).alias("text"))
    )
    assert all(row["text"] == text_by_id[row["doc_id"]] for row in decoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, documents, name, stage
):
    docs = with_conflicting_columns(
        documents(EDGE_CASE_ROWS), "score", "kept", "fingerprint", "rate", "copy"
    )
    result = stored(stage(spark, docs, ""), name)
    assert not result.isEmpty() and preserves_extra_columns(result)
    assert result.columns == docs.columns or stage is corpus_pipeline.encode_pieces


def test_pipeline_handles_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables(documents=[])).isEmpty()
