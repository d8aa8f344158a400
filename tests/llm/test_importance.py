import random

import numpy as np
import pytest

from tests.llm import corpus
from tickbars.llm.importance import (
    NUM_BUCKETS,
    ImportanceModel,
    fit_importance,
    filter_sampled,
    resample,
)


def generate_junk_text(rng):
    words = corpus.generate_words(rng, rng.randint(60, 150))
    return rng.choice(
        [" ### ".join(words), " | ".join(words), " ".join(words[:6] * 20)]
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(16)
    return [
        (
            generate_junk_text(rng)
            if doc_id % 5 == 0
            else corpus.generate_text(rng, rng.randint(40, 600))
        )
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    quality_labels = {doc_id: int(doc_id % 5 > 0) for doc_id in range(300)} | {
        301: None,
        9999: 1,
    }
    docs = corpus.documents(
        spark, [*enumerate(texts), *enumerate(corpus.EDGE_CASE_TEXTS, start=1000)]
    )
    return fit_importance(
        corpus.with_conflicting_columns(docs),
        corpus.labels(spark, quality=quality_labels),
    )


def test_resample_rejects_only_junk_in_unlabelled_documents(spark, texts, model):
    actual = resample(
        corpus.documents(spark, list(enumerate(texts))[300:]), model
    ).collect()
    assert model.target_share == pytest.approx(0.8, abs=0.01)
    assert sorted(row.doc_id for row in actual if not row.kept) == list(
        range(300, 600, 5)
    )


def test_filter_sampled_matches_resample_regardless_of_partitioning(
    spark, texts, model
):
    rows = [*enumerate(texts), (700, None), (701, " ")]
    sampled_ids = {
        row.doc_id
        for row in resample(corpus.documents(spark, rows), model, 0.25)
        .filter("kept")
        .collect()
    }
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows, partitions=1))
    sampled_df = filter_sampled(docs, model, 0.25)
    assert sampled_df.columns == docs.columns
    assert {
        row.doc_id for row in sampled_df.filter("kept = 'mine'").collect()
    } == sampled_ids
    assert len(sampled_ids) == 150


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # Each token has two features, so each additional token triples the weight.
    model = ImportanceModel(np.full(NUM_BUCKETS + 1, np.log(3) / 2), target_share=0.03)
    docs = corpus.documents(
        spark, [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(20_000)]
    )
    sampled_rows = resample(docs, model).filter("kept").collect()
    assert np.mean([row.doc_id % 2 for row in sampled_rows]) == pytest.approx(
        0.75, abs=0.05
    )


def test_blank_texts_are_never_sampled_and_duplicate_rows_tie(spark, model):
    rows = [(1, None), (2, ""), (None, "ba do"), (None, "ba do"), (None, "ba do")]
    actual = resample(corpus.documents(spark, rows), model, 0.1).collect()
    assert (
        sorted((row.kept, row.log_weight is None) for row in actual)
        == [(False, True)] * 2 + [(True, False)] * 3
    )
    assert resample(corpus.documents(spark, rows), model, 0).filter("kept").isEmpty()


def test_empty_training_data_gives_uniform_weights(spark):
    model = fit_importance(
        corpus.documents(spark, []), corpus.labels(spark, quality={})
    )
    assert np.allclose(model.log_ratios, 0) and model.target_share == 1
    assert resample(corpus.documents(spark, []), model).collect() == []
