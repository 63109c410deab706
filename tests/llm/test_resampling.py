import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import jobs
from candlemill.llm.resampling import (
    HashedNgrams,
    ImportanceModel,
    sample_documents,
    fit_importance,
    resample,
    add_importance_weights,
)
from candlemill.llm.tables import read_table
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text):
    words = tokenize(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def noise_of(doc_id):
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def compute_reference_resampling(docs, targets, percent=5):
    features = [hash_ngrams(text) for _, text in docs]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights = [sum(log_ratios[bucket] for bucket in buckets) for buckets in features]
    scores = [weight + noise_of(doc_id) for weight, (doc_id, _) in zip(weights, docs)]
    eligible_indices = [
        i for i, (_, text) in enumerate(docs) if len(tokenize(text)) >= 20
    ]
    eligible_indices.sort(key=lambda i: (-scores[i], docs[i][0] or 0))
    sampled_indices = eligible_indices[: len(eligible_indices) * percent // 100]
    ranks = {i: rank for rank, i in enumerate(sampled_indices, 1)}
    return Counter(
        (doc_id, len(features[i]), weights[i], scores[i], ranks.get(i))
        for i, (doc_id, _) in enumerate(docs)
    )


def test_job_matches_reference_implementation(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    targets = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    actual = jobs.importance_resampling(spark, sample_dir)
    assert actual.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert Counter(map(tuple, actual.collect())) == compute_reference_resampling(
        docs, targets
    )


@pytest.mark.parametrize(
    "targets", [[], [None, "", generate_text(1, 40), generate_text(1, 40)]]
)
def test_handles_edge_case_rows_in_source_and_target(spark, targets):
    rows = [
        (1, None),
        (2, ""),
        (3, " ,\0"),
        (4, "One"),
        (5, "É_é x\x85y\x1cA9 \U0001f600"),
    ]
    rows += [
        (None, generate_text(1, 30)),
        *[(6, generate_text(2, 20))] * 3,
        (7, generate_text(3, 19)),
        (7, generate_text(4, 25)),
    ]
    rows += [(8, generate_text(5, 300_000))]
    docs = with_conflicting_columns(
        make_documents(spark, rows), *RESULT_COLUMNS[1:], "can_be_drawn", "_position"
    )
    model = fit_importance(
        docs, with_conflicting_columns(make_documents(spark, targets))
    )
    actual = sample_documents(docs, model, percent=70).select(*RESULT_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == compute_reference_resampling(
        rows, targets, percent=70
    )
    assert preserves_conflicting_columns(
        add_importance_weights(docs, model).drop("text").collect()
    )


def test_breaks_score_ties_by_lowest_id(spark):
    max_noise = max(map(noise_of, range(10)))
    docs = make_documents(
        spark, [(n, "x " * (20 + max_noise - noise_of(n))) for n in range(10)]
    )
    word_count_model = ImportanceModel(
        HashedNgrams(longest=1, buckets=1), np.array([1])
    )
    actual = (
        sample_documents(docs, word_count_model, percent=30).orderBy("doc_id").collect()
    )
    assert len({row.score for row in actual}) == 1
    assert [row.rank for row in actual] == [1, 2, 3, *[None] * 7]


def test_samples_documents_similar_to_target(spark):
    topic = generate_text(0, 15)
    texts = [
        f"{generate_text(n, 15)} {topic}" if n % 10 == 0 else generate_text(n, 30)
        for n in range(1, 201)
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    sampled_rows = resample(docs, make_documents(spark, [topic] * 200)).collect()
    assert len(sampled_rows) == 10 and all(topic in row.text for row in sampled_rows)
    assert preserves_conflicting_columns(sampled_rows)
