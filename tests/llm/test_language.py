"""Language identification tests using three synthetic languages."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs, language
from candlemill.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_batch_languages,
    identify_languages,
)
from candlemill.llm.tables import read_table
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka ki ko ta ti ne",
    "bb": "sch ung ei ber ta ch",
    "cc": "ão ou lé mi ra ne",
}


def spoken(lang: str, count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, spoken(lang, 400, seed)) for lang in SYLLABLES for seed in range(1, 6)
    ]
    edge_case_rows = [(None, spoken("aa", 9)), ("aa", None), ("bb", ""), rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            create_local_dataframe(spark, rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"bb": 3}, {"bb": 1}),
        ({"aa": 30, "cc": 70}, {"cc": 0.7, "aa": 0.3}),
        ({"aa": 100, "bb": 60, "cc": 40}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}),
        ({"aa": 200, "bb": 1}, {"aa": 1}),
        ({"aa": 100_000, "bb": 150_000}, {"bb": 0.6, "aa": 0.4}),
    ],
)
def test_identifies_languages_and_proportions(spark, model, counts, expected):
    text = "\n".join(spoken(lang, count) for lang, count in counts.items())
    row = identify_languages(make_documents(spark, [text]), model).drop("text").first()
    assert [component.lang for component in row.mixture] == list(expected)
    assert dict(row.mixture) == pytest.approx(expected, abs=0.02)
    assert (row.lang_pred, row.lang_score) == pytest.approx(
        tuple(row.mixture[0]), abs=0.01
    )


def test_unknown_script_predicts_known_language_with_low_score(spark, model):
    row = identify_languages(
        make_documents(spark, ["слово другое третье"]), model
    ).first()
    assert row.lang_pred in SYLLABLES and row.lang_score < 0.1


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 \N{COMBINING ACUTE ACCENT}!")]
    rows += [(None, spoken("cc", 9))] * 2
    docs = with_conflicting_columns(
        make_documents(spark, rows), "lang", "lang_pred", "mixture"
    )
    predictions = identify_languages(docs, model).collect()
    assert all(
        (row.lang_pred, row.lang_score, row.mixture) == ("und", 0, [])
        for row in predictions[:3]
    )
    assert (
        predictions[3] == predictions[4]
        and predictions[3].lang_pred == "cc"
        and preserves_conflicting_columns(predictions)
    )


def test_breaks_ties_alphabetically(spark):
    same_text_df = create_local_dataframe(
        spark, [(lang, spoken("aa", 2000)) for lang in ("y", "x")], LABELLED_SCHEMA
    )
    row = identify_languages(
        make_documents(spark, [spoken("aa", 9)]), fit_language_model(same_text_df)
    ).first()
    assert (row.lang_pred, row.lang_score) == ("x", pytest.approx(0.5, abs=0.01))


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = fit_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_results_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = [
        f"{spoken('aa', 40 + seed, seed)} {spoken('cc', 70, seed)}"
        for seed in range(20)
    ]
    texts += ["", spoken("bb", 500).replace(" ", "")]
    batch_results = identify_batch_languages(pa.array(texts), model, 10).to_pylist()
    assert batch_results == [
        identify_batch_languages(pa.array([text]), model, 10)[0].as_py()
        for text in texts
    ]

    monkeypatch.setattr(language, "_CELLS", 400)
    chunked_results = identify_batch_languages(pa.array(texts), model, 10).to_pylist()
    assert chunked_results == batch_results


@pytest.mark.parametrize("n_texts", [1, 500])
def test_peak_memory_stays_bounded_with_many_languages(model, n_texts):
    texts = pa.array(
        [spoken("bb", 120_000 // n_texts, seed) for seed in range(n_texts)]
    )
    log_probabilities = np.ascontiguousarray(
        model.log_probabilities[:, [0] * 99 + [1, 3]]
    )
    large_model = LanguageModel(
        (*(f"a{i}" for i in range(99)), "bb"), log_probabilities
    )

    def measure_peak_bytes(language_model):
        tracemalloc.start()
        try:
            assert identify_batch_languages(texts, language_model, 10).field(
                "lang_pred"
            ).unique().to_pylist() == ["bb"]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(large_model) < 1.5 * measure_peak_bytes(model)


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = jobs.language_id(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
