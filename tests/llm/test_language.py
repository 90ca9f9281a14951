import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.arrays import flat_bytes
from tallyworks.llm.gru import PADDING, BidirectionalGRU
from tallyworks.llm.language import (
    LanguageIdentifier,
    _sample_examples,
    pooled_probabilities,
)
from tallyworks.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    preserves_extra_columns,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same, read_pandas, to_pandas


@pytest.fixture(scope="module")
def identifier(documents):
    rows = [
        (seed, generate_text(60, seed, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    labelled = with_conflicting_columns(
        documents([*rows, *EDGE_CASE_ROWS, (5, "123", "digits")])
    )
    return LanguageIdentifier.fit(labelled, n_steps=80)


@pytest.fixture
def network():
    return BidirectionalGRU(
        *(
            weights.astype(float)
            for weights in BidirectionalGRU.random(3, 2, np.random.default_rng(0))
        )
    )


def test_backpropagation_matches_finite_differences(network):
    tokens = np.array([[1, 2], [2, 3], [1, PADDING], [4, PADDING]])
    labels = np.array([0, 1])

    def loss(weights):
        return -np.log(
            BidirectionalGRU(*weights).probabilities(tokens)[:, labels, [0, 1]][
                tokens != PADDING
            ]
        ).mean()

    rng = np.random.default_rng(1)
    for i, gradient in enumerate(network.gradients(tokens, labels)):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus, weights_minus = (
            [*network[:i], network[i] + sign * perturbation, *network[i + 1 :]]
            for sign in (1, -1)
        )
        assert (loss(weights_plus) - loss(weights_minus)) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_byte_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_second_token(*tokens):
        return network.probabilities(np.array(tokens)[:, None])[1, 0, 0]

    assert predict_second_token(1, 2, 3) == predict_second_token(
        1, 2, 3, PADDING, PADDING
    )
    assert (
        len(
            {
                predict_second_token(1, 2, 3),
                predict_second_token(9, 2, 3),
                predict_second_token(1, 2, 9),
            }
        )
        == 3
    )


def test_pooled_probabilities_match_language_byte_fractions(identifier):
    north_text = generate_text(2000, 1)
    south_text = generate_text(9000, 2, "south")
    (pooled,) = pooled_probabilities(
        identifier.network, *flat_bytes(pa.array([f"{north_text} {south_text}"]))
    )
    north_fraction = len(north_text) / len(f"{north_text} {south_text}".encode())
    assert identifier.languages == ["east", "north", "south"]
    assert pooled == pytest.approx([0, north_fraction, 1 - north_fraction], abs=0.03)


def test_predicts_language_only_for_edge_case_rows_with_letters(documents, identifier):
    docs = with_conflicting_columns(
        documents(
            [*EDGE_CASE_ROWS, (5, "12 + 3 😀"), (6, generate_text(9, 1, "east"))]
        ),
        "score",
    )
    actual = records(identifier.predict(docs))
    assert [row["lang_pred"] for row in actual] == ["und"] * 3 + ["north"] * 5 + [
        "und",
        "north",
        "north",
        "und",
        "east",
    ]
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.8 < row["score"] <= 1
        for row in actual
    )
    accepted = identifier.accept(docs)
    assert (
        accepted.columns == docs.columns
        and accepted.count() == 8
        and preserves_extra_columns(accepted)
    )


def test_rejects_text_mixing_three_languages(documents, identifier):
    mixed_text = " ".join(
        generate_text(200, 1, lang).encode()[:900].decode(errors="ignore")
        for lang in SYLLABLES
    )
    assert_same(
        identifier.accept(documents([mixed_text, generate_text(50, 7)])).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_fit_and_predict_handle_empty_input(documents, identifier):
    untrained = LanguageIdentifier.fit(documents([]))
    assert_same(
        untrained.predict(documents(["word"])).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert_same(untrained.accept(documents(["word", "1"])).select("doc_id"), [(0,)])
    assert identifier.predict(documents([])).isEmpty()


def test_sampling_is_bounded_stratified_and_order_independent(documents):
    rows = [
        (doc_id, generate_text(200, doc_id), "rare" if doc_id < 10 else "common")
        for doc_id in range(1000)
    ]
    examples = _sample_examples(documents(rows), 50, seed=0)
    assert len(examples) <= 50 and examples["lang"].to_pylist().count("rare") == 10
    assert examples.equals(
        _sample_examples(documents(rows[::-1]).repartition(3), 50, seed=0)
    )


def test_query_predicts_held_out_documents_without_label_leakage(spark, sample, tables):
    docs = read_pandas(sample, "documents")
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)
    folder = tables(documents=docs.assign(lang=docs.lang.mask(held_out, "hidden")))
    actual = docs.merge(to_pandas(language_predictions(spark, folder)))
    assert (actual.held_out == held_out).all() and actual.score.between(0, 1).all()
    assert (actual.lang_pred == actual.lang)[held_out].mean() > 0.97
