import random

import duckdb
import pytest

from candlemill.llm import jobs
from candlemill.llm.line_dedup import DEDUPLICATED_LINES_SQL, remove_repeated_lines
from candlemill.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def deduplicate_lines_with_duckdb(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(DEDUPLICATED_LINES_SQL).to_arrow_table()


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\nb\r\n\nc\nd\n\ny",
        "a\nb\nz\nc\nd",
        "b\nc\nd",
        "k\nk\nk\nk\nk",
    ]
    rows = sorted(remove_repeated_lines(make_documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        "a\nb\nc\nd",
        "x\n\ny",
        "a\nb\nz\nc\nd",
        "",
        "k",
    ]
    assert [row.n_removed_lines for row in rows] == [0, 5, 0, 3, 4]


def test_matches_reference_sql_on_random_texts(spark):
    rng = random.Random(5)
    lines = ["a", "b", " b", "c\r", "d", "e", "f", "é", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    docs = make_documents(spark, [*texts, None])
    assert_same_rows(
        remove_repeated_lines(docs.repartition(5)), deduplicate_lines_with_duckdb(docs)
    )


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    deduplicated = jobs.line_dedup(spark, sample_dir)
    deduplicated.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert_same_rows(
        deduplicated,
        deduplicate_lines_with_duckdb(read_table(spark, sample_dir, "documents")),
    )


def test_preserves_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        *[(2, "x\ny\nz")] * 2,
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_removed_lines")
    deduplicated = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [row.text for row in deduplicated] == [
        "a\nb\nc",
        "d",
        "x\ny\nz",
        "x\ny\nz",
        None,
        "",
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_deduplicates_very_long_texts_without_truncation(spark):
    body = "\n".join(f"line {i}" for i in range(60_000))
    deduplicated = collect_by_key(
        remove_repeated_lines(make_documents(spark, [body, f"new\n{body}\nend"]))
    )
    assert (deduplicated[0].text, deduplicated[1].text) == (body, "new\nend")


def test_window_shared_by_all_documents_is_not_a_join_key(spark, capsys):
    docs = make_documents(spark, [f"own {i}\na\nb\nc" for i in range(3000)])
    deduplicated = remove_repeated_lines(docs)
    deduplicated.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert len(joins) == 1 and "doc_id" in joins[0]
    assert [row.n_removed_lines for row in sorted(deduplicated.collect())] == [0] + [
        3
    ] * 2999


@pytest.mark.parametrize(("window", "left"), [(1, "x"), (2, "x\nd"), (3, "a\nb\nx\nd")])
def test_window_size_is_configurable(spark, window, left):
    deduplicated = remove_repeated_lines(
        make_documents(spark, ["a\nb\nc\nd", "a\nb\nx\nd"]), window
    )
    assert [row.text for row in sorted(deduplicated.collect())] == ["a\nb\nc\nd", left]
