import random
from math import log

import pyarrow as pa
import pytest

from tests.llm import corpus
from tickbars.llm.language import fit_languages, identify_language

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": corpus.SYLLABLES[:9],
    "bb": corpus.SYLLABLES[6:],
    "cc": ("ba", "zi", "żó", "ść", "ßü", "ñé"),
}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def predict_languages(spark, model, texts):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", identify_language(model)).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (corpus.generate_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in ("aa", "bb", "bb", "cc") * 10
    ]
    edge_case_rows = [
        *((text, "aa") for text in corpus.EDGE_CASE_TEXTS),
        ("unlabelled words", None),
    ]
    return fit_languages(
        corpus.with_conflicting_columns(
            make_labelled_df(spark, [*rows, *edge_case_rows])
        )
    )


def test_identifies_held_out_and_out_of_vocabulary_texts(spark, model):
    rng = random.Random(11)
    languages = list(SYLLABLES) * 20
    texts = [corpus.generate_text(rng, 8, SYLLABLES[lang]) for lang in languages]
    oov_texts = [text.replace(" ", "").title() + "?" for text in texts]
    predictions = predict_languages(spark, model, texts + oov_texts)
    assert [prediction.lang_pred for prediction in predictions] == languages * 2
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(12)
    text = f"{corpus.generate_text(rng, 20_000, SYLLABLES['aa'])} {corpus.generate_text(rng, 60_000, SYLLABLES['cc'])}"
    assert predict_languages(spark, model, [text])[0].lang_pred == "cc"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(spark, model):
    *non_alphabetic, unknown_script = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 = 15!", "́ 🙂", "Привет"]
    )
    assert non_alphabetic == [("und", 0.0)] * 5
    assert unknown_script == ("bb", pytest.approx(1 / 3, abs=0.1))


def test_known_words_score_directly_and_unknown_words_back_off_to_longest_ngrams(spark):
    model = fit_languages(
        make_labelled_df(spark, [("ab ab ab cd", "xx"), ("ab e", "yy")]),
        min_frequency=0.01,
    )
    known_scores, backoff_scores = model.word_scores(pa.array(["ab", "cdq"])).T
    assert known_scores == pytest.approx([log(3 / 4 / 0.01), log(1 / 2 / 0.01)])
    # " cdq " has no known 4-grams. Its only known trigram is " cd", one of eight in the first language.
    assert backoff_scores == pytest.approx([log(1 / 8 / 0.01), 0])


def test_empty_model_predicts_undetermined(spark):
    model = fit_languages(make_labelled_df(spark, []))
    assert predict_languages(spark, model, ["words"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
