import random

import numpy as np

from tests.llm import corpus
from tickbars.llm.logistic import fit_logistic
from tickbars.llm.toxicity import category_probabilities, fit_classifier_chain

# Synthetic stems used as placeholders for abusive words.
INSULTS = ("grorx", "snyxl", "plyrq")
THREATS = ("krazzy", "thwyck")


def generate_toxic_text(rng, num_insults, num_threats, length=40):
    words = corpus.generate_words(rng, length)
    words += [
        rng.choice(stems) + rng.choice(corpus.SYLLABLES)
        for stems in [INSULTS] * num_insults + [THREATS] * num_threats
    ]
    return " ".join(words)


def predict_probabilities(spark, chain, texts):
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    return [
        probs
        for _, probs in sorted(
            docs_df.select("doc_id", category_probabilities(chain)).collect()
        )
    ]


def test_classifier_chain_predicts_every_category_on_held_out_texts(spark):
    rng = random.Random(13)
    category_flags = [
        (int(rng.random() < 0.15), int(rng.random() < 0.1)) for _ in range(700)
    ]
    texts = [generate_toxic_text(rng, *flags) for flags in category_flags]
    true_labels = [
        (insult, threat, insult | threat) for insult, threat in category_flags
    ]
    train_labels = {
        category: {
            doc_id: None if doc_id % 50 == index else true_labels[doc_id][index]
            for doc_id in range(500)
        }
        for index, category in enumerate(("insult", "threat", "toxic"))
    }
    rows = [
        *enumerate(texts),
        *enumerate(texts[:20]),
        *enumerate(corpus.EDGE_CASE_TEXTS[:3]),
        (None, texts[0]),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    chain = fit_classifier_chain(
        docs_df, corpus.labels(spark, **train_labels), list(train_labels)
    )

    long_texts = [
        generate_toxic_text(rng, 1, 0, 50_000).upper(),
        generate_toxic_text(rng, 0, 0, 50_000),
    ]
    *text_probs, null_probs, blank_probs = predict_probabilities(
        spark, chain, [*texts[500:], *long_texts, None, " "]
    )
    predictions = [
        tuple(prob > model.threshold for prob, model in zip(probs, chain))
        for probs in text_probs
    ]
    assert predictions == [*true_labels[500:], (1, 0, 1), (0, 0, 0)]
    assert null_probs == blank_probs == (0, 0, 0)
    assert chain[2].weights["insult"] > 0 and chain[2].weights["threat"] > 0


def test_downstream_model_gives_low_weight_to_overfit_upstream_model(spark):
    rng = random.Random(14)
    random_labels = {doc_id: rng.randint(0, 1) for doc_id in range(200)}
    docs_df = corpus.documents(
        spark, [(doc_id, corpus.generate_text(rng, 60)) for doc_id in random_labels]
    )
    first, second = fit_classifier_chain(
        docs_df,
        corpus.labels(spark, first=random_labels, second=random_labels),
        ["first", "second"],
        penalty=0.05,
    )
    assert len(first.weights) > 50
    assert second.weights.get("first", 0) < 1


def test_regularization_is_reduced_when_it_would_suppress_all_insults(spark):
    rng = random.Random(16)
    toxic_labels = {doc_id: int(doc_id % 10 == 0) for doc_id in range(400)}
    docs_df = corpus.documents(
        spark,
        [
            (doc_id, generate_toxic_text(rng, label, 0, length=8))
            for doc_id, label in toxic_labels.items()
        ],
    )
    (model,) = chain = fit_classifier_chain(
        docs_df, corpus.labels(spark, toxic=toxic_labels), ["toxic"], penalty=1.2
    )
    text_probs = predict_probabilities(
        spark,
        chain,
        [generate_toxic_text(rng, label, 0, length=8) for label in [0, 1] * 10],
    )
    assert [probs.toxic > model.threshold for probs in text_probs] == [False, True] * 10


def test_model_trained_on_empty_input_flags_nothing(spark):
    (model,) = chain = fit_classifier_chain(
        corpus.documents(spark, []), corpus.labels(spark, toxic={}), ["toxic"]
    )
    assert (
        predict_probabilities(spark, chain, ["any words"])[0].toxic <= model.threshold
    )
    assert predict_probabilities(spark, chain, []) == []


def test_logistic_regression_recovers_sparse_weights():
    rng = np.random.default_rng(15)
    feature_masks = rng.random((20, 6000)) < 0.3
    labels = (
        rng.logistic(size=6000) < 3 * feature_masks[0] - 2 * feature_masks[1] - 1
    ).astype(float)
    features = {
        feature_id: (np.flatnonzero(mask), 1.0)
        for feature_id, mask in enumerate(feature_masks)
    }
    intercept, weights, _ = fit_logistic(features, labels, penalty=0.6)
    assert sorted(weights) == [0, 1]
    assert np.allclose([intercept, weights[0], weights[1]], [-1, 3, -2], atol=0.3)
