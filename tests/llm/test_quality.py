import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)
from zoneflow.llm.quality import NgramHasher, Ftrl, QualityModel, _sample_labels, train
from zoneflow.session import create_small_dataframe


def junk(seed: int) -> str:
    """Generate synthetic low-quality text that is all caps, symbol-heavy or repetitive."""
    tokens = words(seed, 20 + seed % 60)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:2] * 30)][
        seed % 3
    ]


def make_text(doc_id: int) -> str:
    return junk(doc_id) if doc_id % 4 == 0 else make_prose(doc_id, 20 + doc_id % 60)


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(400)),
        (1, make_text(1)),
        (500, None),
        (None, "no id"),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)),
        (1, 1),
        (2, None),
        (3, 7),
        (500, 1),
        (None, 0),
    ]
    return train(
        with_conflicting_columns(documents(spark, rows)),
        make_labels(spark, labels),
        shard_bytes=60_000,
    )


def test_classifies_unseen_texts_accurately(spark, model):
    scored_df = model.score(
        documents(spark, ((doc_id, make_text(doc_id)) for doc_id in range(1000, 1400)))
    )
    assert (
        np.mean(
            [
                (score >= 0.3) == (doc_id % 4 > 0)
                for doc_id, score in collect_rows(scored_df, "doc_id", "score")
            ]
        )
        > 0.98
    )
    assert np.count_nonzero(model.weights) < 0.01 * len(model.weights)


def test_scoring_preserves_columns_and_uses_full_text(spark, model):
    clean_text = make_prose(1, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        clean_text + " " + " ".join(map(junk, range(1500))),
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    scored_df = model.score(docs_df)
    scores = [score for _, score in sorted(collect_rows(scored_df, "doc_id", "score"))]
    assert scored_df.columns == docs_df.columns
    assert scores == pytest.approx(
        [model.probabilities(pa.array([text], pa.string()))[0] for text in texts]
    )
    assert scores[0] == scores[1] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert scores[-3] == scores[-2] > 0.5 > scores[-1]


def test_ftrl_updates_match_published_algorithm():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.3)
    rng = random.Random(0)
    state = np.zeros((2, 6))
    z, n = [0.0] * 6, [0.0] * 6
    for _ in range(200):
        x, y = {i: rng.random() for i in rng.sample(range(6), 3)}, rng.randint(0, 1)
        learner.learn(state, np.array(list(x)), np.array(list(x.values())), y)
        w = {
            i: (abs(z[i]) > 0.2)
            * (math.copysign(0.2, z[i]) - z[i])
            / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
            for i in x
        }
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - y) * x[i]
            z[i], n[i] = (
                z[i] + g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i],
                n[i] + g * g,
            )
    assert state == pytest.approx(np.array([z, n]))


def test_feature_vectors_have_unit_norm_for_all_text_lengths():
    row_indices, _, values = NgramHasher().of(
        pa.array(["word", make_prose(0, 50), junk(2), make_prose(1, 9000)])
    )
    assert np.bincount(row_indices, values**2) == pytest.approx([1] * 4)


def test_sample_size_is_bounded_and_conflicting_labels_are_averaged(spark):
    labels_df = make_labels(
        spark, [(doc_id, label) for doc_id in range(3000) for label in (0, 1)]
    )
    sample = collect_rows(_sample_labels(labels_df, 50))
    assert len(sample) == 50 and {label for _, label in sample} == {0.5}
    assert sample == collect_rows(_sample_labels(labels_df.repartition(5), 50))
    assert _sample_labels(labels_df, 3000).count() == 3000


def test_score_defaults_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert collect_rows(
        train(docs_df, make_labels(spark, [])).score(docs_df), "score"
    ) == [(0.5,)]


@pytest.mark.parametrize("n_labels", [0, 40])
def test_model_save_and_load_preserves_scores(spark, folder, n_labels):
    texts = [
        make_prose(doc_id, 60) if doc_id % 2 else "buy now " * 30
        for doc_id in range(40)
    ]
    labels_df = create_small_dataframe(
        spark,
        ((doc_id, doc_id % 2) for doc_id in range(n_labels)),
        "doc_id long, label int",
    )
    model = train(
        documents(spark, enumerate(texts)),
        labels_df,
        NgramHasher(bits=12, order=3),
        epochs=1,
    )
    model.save(folder / "model.json")
    loaded = QualityModel.load(folder / "model.json")
    test_texts = pa.array([*texts, *EDGE_CASE_TEXTS])
    assert (
        loaded.probabilities(test_texts).tolist()
        == model.probabilities(test_texts).tolist()
    )
    assert loaded.features == model.features and loaded.weights.any() == bool(n_labels)
    with pytest.raises(FileExistsError):
        model.save(folder / "model.json")
