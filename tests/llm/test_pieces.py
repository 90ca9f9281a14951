import math
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import flat_bytes
from tallyworks.llm.lattice import Lattice, sample_paths
from tallyworks.llm.pieces import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode,
    sample_segmentations,
)
from tallyworks.llm.queries import piece_samples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import read_pandas, to_pandas

ALPHA = 0.2


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def draw(model):
    trie = model.trie(ALPHA)
    return lambda texts, seeds, n: sample_paths(
        Lattice(trie, *flat_bytes(pa.array(texts))), seeds, n
    )


def enumerate_segmentations(model, text):
    """Return the probability of each segmentation of ``text``. Every character must be in the vocabulary."""
    vocab = {
        model.surfaces[piece_id].decode(): piece_id for piece_id in model.ordinary_ids
    }

    def segment(suffix):
        prefixes = [
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in vocab
        ]
        return (
            [
                (vocab[prefix], *tail)
                for prefix in prefixes
                for tail in segment(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * model.log_probs[list(ids)].sum()) for ids in segment(text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_too_many_samples_returns_each_segmentation_once(model, draw):
    expected = enumerate_segmentations(model, " the  été")
    (samples,) = draw([" the  été"], [1], len(expected) + 5)
    assert len(samples) == len(expected) > 50
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert {sample.log_inclusion for sample in samples} == {0.0}


def test_sample_order_distribution_matches_sampling_without_replacement(model, draw):
    probs = enumerate_segmentations(model, " in")
    n_trials = 6000
    observed = Counter(
        tuple(tuple(sample.ids) for sample in trial)
        for trial in draw([" in"] * n_trials, range(n_trials), 3)
    )
    for order in permutations(probs, 3):
        a, b, c = (probs[ids] for ids in order)
        expected = n_trials * a * b / (1 - a) * c / (1 - a - b)
        assert abs(observed[order] - expected) < 4 * math.sqrt(expected) + 1


def test_inclusion_weights_give_unbiased_estimates(model, draw):
    probs = enumerate_segmentations(model, " there is")
    n_trials = 3000
    estimates = [
        sum(
            math.exp(sample.log_prob - sample.log_inclusion) * len(sample.ids)
            for sample in trial
        )
        for trial in draw([" there is"] * n_trials, range(n_trials), 5)
    ]
    expected_length = sum(prob * len(ids) for ids, prob in probs.items())
    assert abs(np.mean(estimates) - expected_length) < 4 * np.std(
        estimates
    ) / math.sqrt(n_trials)


def test_samples_depend_on_seed_but_not_batching(draw):
    def get_ids(samples):
        return [sample.ids.tolist() for sample in samples]

    text = generate_text(50, 1)
    other_seed, _, same_seed = draw([text, generate_text(80, 2), text], [8, 9, -7], 3)
    assert (
        get_ids(draw([text], [-7], 3)[0]) == get_ids(same_seed) != get_ids(other_seed)
    )


def test_edge_case_rows_round_trip_through_decode_and_sentencepiece(documents, model):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "  two  spaces "),
        (11, "a▁b <s> <0x41> 𓀀 ﬁ"),
        (12, "x" * 3000),
    ]
    docs = with_conflicting_columns(documents(rows), "ids", "sample").selectExpr(
        "*", "coalesce(text, '') AS original"
    )
    result = sample_segmentations(docs, model).withColumn(
        "decoded", decode("ids", model)
    )
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    actual = records(result)
    assert all(
        row["decoded"] == row["original"] == processor.decode(row["ids"])
        for row in actual
    )
    assert all(row["round_trip"] for row in actual)
    # The three empty texts have one segmentation each, and the whitespace-only text has two.
    assert Counter(row["sample"] for row in actual) == {
        0: len(rows),
        1: len(rows) - 3,
        2: len(rows) - 4,
    }
    assert preserves_extra_columns(result)
    assert [(row["ids"], row["log_prob"]) for row in actual if row["doc_id"] == 1] == [
        ([], 0.0)
    ]
    assert sorted(
        Counter(tuple(row["ids"]) for row in actual if row["doc_id"] == 4).values()
    ) == [1, 1, 1, 2, 2, 2]


def test_decode_handles_null_special_and_invalid_ids(frame, model):
    the_id = model.surfaces.index(b" the")
    byte_id = int(model.byte_ids[0xFF])
    ids_df = frame(
        [(None,), ([],), ([1, the_id, the_id, 2],), ([the_id, None, 10**6, byte_id],)],
        "ids array<int>",
    )
    assert [text for (text,) in ids_df.select(decode("ids", model)).collect()] == [
        None,
        "",
        "the the",
        "the ⁇  ⁇ �",
    ]


def test_handles_empty_input_and_null_or_empty_text(documents, model):
    assert sample_segmentations(documents([]), model).isEmpty()
    assert [
        row["ids"]
        for row in records(sample_segmentations(documents([None, ""]), model))
    ] == [[], []]


def test_piece_samples_query_returns_distinct_segmentations_for_every_document(
    spark, small_sample
):
    actual = to_pandas(piece_samples(spark, small_sample))
    assert actual.round_trip.all() and set(actual.doc_id) == set(
        read_pandas(small_sample, "documents").doc_id
    )
    assert (
        not actual.assign(ids=actual.ids.map(tuple)).duplicated(["doc_id", "ids"]).any()
    )
