"""Table writes recover from interruptions and are idempotent on rerun."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull

from candlemill.__main__ import main
from candlemill.execution import create_local_dataframe, get_shared_folder
from candlemill.plans import features, ingest, signals
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, FEATURES, INDICATORS
from candlemill.settings import RUN_TIME
from candlemill.sources.inputs import read_input
from candlemill.sources.tables import OutputFolder
from tests.builders import hour, collect_rows, session_settings, write_table
from tests.comparison import assert_same_rows, defined
from tests.faults import stopped_while_writing


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


def make_id_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, value string")


def test_upserts_deletes_and_compaction(spark, output):
    table = output.table("pairs", ["id"])
    table.replace(make_id_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        make_id_value_df(spark, (1, None), (2, "B"), (4, "d")), deleted=isnull("value")
    )
    table.upsert(make_id_value_df(spark, (1, "A"), (4, None)), deleted=isnull("value"))
    reopened = output.table("pairs", ["id"])
    assert collect_rows(reopened.read(before=2), "id", "value") == [
        (2, "B"),
        (3, "c"),
        (4, "d"),
    ]
    assert collect_rows(reopened.read(), "id", "value") == [
        (1, "A"),
        (2, "B"),
        (3, "c"),
    ]
    reopened.compact()
    assert all("-merged-" in path for path in table.read().inputFiles())
    table.upsert(make_id_value_df(spark, (3, "C")), version=3)
    assert collect_rows(table.read(), "id", "value") == [(1, "A"), (2, "B"), (3, "C")]


def test_table_resumes_from_compacted_version_alone(spark, output):
    table = output.table("pairs", ["id"])
    for value in "abc":
        table.upsert(make_id_value_df(spark, (1, value), (2, value)))
    with pytest.raises(ValueError, match="with its key"):
        output.table("pairs").read()
    table.compact()
    [compacted_dir] = Path(table.path).glob("*-merged-*")
    shutil.copytree(compacted_dir, output.path(f"expired/{compacted_dir.name}"))

    vacuumed_table = output.table("expired", ["id"])
    vacuumed_table.start_as(lambda: make_id_value_df(spark, (9, "start")))
    vacuumed_table.upsert(make_id_value_df(spark, (1, "d")))
    assert collect_rows(vacuumed_table.read(), "id", "value") == [(1, "d"), (2, "c")]


def test_versioned_append_is_idempotent(spark, output):
    table = output.table("pairs", schema="id int, value string")
    assert table.read().isEmpty()
    with stopped_while_writing("pairs"):
        table.append(make_id_value_df(spark, (0, "lost")), 7)
    table.append(make_id_value_df(spark, (1, "first")), 7)
    table.append(make_id_value_df(spark, (2, "again")), 7)
    assert collect_rows(table.read(), "value") == [("first",)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_every_load_is_valid_or_quarantined_with_a_reason(spark, odd_dir, output):
    ingest.clean_bar_series(spark, odd_dir, output.root)
    quarantined_df = (
        output.table("quarantined_loads").read().where(col("reason").startswith("bad_"))
    )
    valid_count = defined("valid_loads", odd_dir).num_rows
    assert (
        quarantined_df.count() + valid_count
        == read_input(spark, odd_dir, "bar_history").count()
    )


def test_refresh_populates_each_quarantine_table(spark, odd_dir, output):
    ingest.market_data_refresh(spark, odd_dir, output.root)
    for record_type in ("lines", "fetches", "candles", "quotes"):
        assert not output.table(f"quarantined_{record_type}").read().isEmpty()


def test_interrupted_merge_preserves_table_and_completes_on_rerun(
    spark, odd_dir, output
):
    table = output.table("bars", BAR_KEY)
    with stopped_while_writing("bars", version=1):
        ingest.history_backfill_merge(spark, odd_dir, output.root)
    assert_same_rows(
        table.read(), defined("clean_bar_series", odd_dir).select(BAR_COLUMNS)
    )

    expected = defined("history_backfill_merge", odd_dir)
    assert_same_rows(
        ingest.history_backfill_merge(spark, odd_dir, output.root), expected
    )
    rerun_df = ingest.history_backfill_merge(spark, odd_dir, output.root)
    assert_same_rows(rerun_df.select(*BAR_COLUMNS), expected.select(BAR_COLUMNS))
    assert set(collect_rows(rerun_df, "change_kind")) == {("kept",), ("same",)}


def test_incremental_and_full_builds_produce_same_feature_table(spark, odd_dir, output):
    expected = defined("feature_table_build", odd_dir)
    with stopped_while_writing("features", version=1):
        features.feature_table_increment(spark, odd_dir, output.root)
    for job in [features.feature_table_increment] * 2 + [features.feature_table_build]:
        job(spark, odd_dir, output.root)
        stored_df = output.table("features", BAR_KEY).read()
        assert_same_rows(stored_df.select(*BAR_COLUMNS, *INDICATORS), expected)


def test_log_records_each_signal_and_input_entry_exactly_once(
    spark, odd_dir, output, tmp_path
):
    for name in ("bar_history.parquet", "forecasts.parquet"):
        (tmp_path / name).symlink_to(Path(odd_dir, name))

    def update_log(hour_offset):
        return signals.signal_log_update(
            spark, str(tmp_path), output.root, hour(hour_offset)
        )

    assert set(collect_rows(update_log(0), "line_no", "is_new")) == {(1, True)}
    entries = [
        (i, "BUSY/USD", f"old {i}", 1.0, "NONE", 50.0, 1.0, 1.0) for i in range(3)
    ]
    write_table(tmp_path, "signal_log", entries[:2])
    with stopped_while_writing("log_tail"):
        update_log(1)
    write_table(tmp_path, "signal_log", entries)
    lines = collect_rows(
        update_log(2).where("symbol = 'BUSY/USD'"), "line_no", "is_new", "time_label"
    )
    assert lines[0][:2] == (1, True)
    assert lines[1:] == [(2, False, "old 0"), (3, False, "old 1"), (4, False, "old 2")]


def test_job_requires_run_time(spark, odd_dir, monkeypatch):
    monkeypatch.delenv("CANDLEMILL_RUN_TIME", raising=False)
    with session_settings(spark, {RUN_TIME: ""}):
        with pytest.raises(ValueError, match="run_time"):
            ingest.macro_quote_ingest(spark, odd_dir)
        monkeypatch.setenv("CANDLEMILL_RUN_TIME", "2001-01-01")
        assert ingest.macro_quote_ingest(spark, odd_dir).isEmpty()


def test_cli_runs_job(spark, odd_dir, output):
    arguments = ["macro_quote_ingest", "--input", odd_dir, "--output", output.root]
    main(
        [
            *arguments,
            "--run-time",
            "2025-03-14T05:30+05:30",
            "--result",
            output.path("result"),
        ]
    )
    result_df = spark.read.parquet(output.path("result"))
    assert_same_rows(result_df, defined("macro_quote_ingest", odd_dir))


def test_cli_forwards_trading_rules(spark, odd_dir, output):
    main(
        [
            "signal_decisions",
            "--input",
            odd_dir,
            "--gate",
            "0.7",
            "--result",
            output.root,
        ]
    )
    confidences = collect_rows(
        spark.read.parquet(output.root).where("prediction >= 0"), "confidence"
    )
    default_confidences = (
        defined("signal_decisions", odd_dir)
        .to_pandas()
        .query("prediction >= 0")
        .confidence
    )
    assert default_confidences.min() < 0.7 <= confidences[0][0]


def test_training_set_is_partitioned_by_split(spark, output, odd_dir):
    result_df = features.training_set_build(spark, odd_dir, output.root)
    (version,) = output.table("training_set").versions()
    for split in ("train", "test"):
        stored_df = spark.read.parquet(f"{version.path}/split={split}")
        assert stored_df.columns == [*BAR_KEY, *FEATURES, "target"]
        assert_same_rows(
            stored_df, result_df.where(col("split") == split).drop("split")
        )
    assert (
        output.table("scaler").read().count()
        == result_df.select("symbol").distinct().count()
    )
