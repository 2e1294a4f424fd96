import os
import shutil

import pytest

from riskbook.plans import loading, streams
from riskbook.workspace import SHARED_FOLDER, Workspace


@pytest.fixture
def shared_session(spark, tmp_path):
    """A session that names a common folder."""
    spark.conf.set(SHARED_FOLDER, str(tmp_path / "shared"))
    yield spark
    spark.conf.unset(SHARED_FOLDER)


def _forget(spark, ws):
    """What a new session knows of a workspace: its files, not its catalog entries."""
    for name in ws.tables():
        spark.sql(f"DROP TABLE {ws.qualified(name)}")


def test_shared_workspace_is_found_again(shared_session):
    spark = shared_session
    ws = Workspace.shared(spark, "book", "a")
    ws.replace(spark.range(3), "loans")
    ws.append(spark.range(2), "loans")
    ws.replace(spark.range(7), "scores")
    ws.replace(spark.range(8), "scores")
    # A write that stopped half-way has no marker and is passed over.
    os.makedirs(f"{ws.root}/tables/scores/v00000003")
    _forget(spark, ws)
    again = Workspace.shared(spark, "book", "a")
    assert again.read("loans").count() == 5 and again.read("scores").count() == 8
    assert again.replace(spark.range(9), "scores").count() == 9
    assert Workspace.shared(spark, "book", "b").tables() == []


def test_failed_write_keeps_the_old_table(spark):
    ws = Workspace.create(spark, "failing")
    ws.replace(spark.range(3), "loans")
    with pytest.raises(Exception):
        ws.replace(spark.range(3).selectExpr("raise_error('stop') AS id"), "loans")
    assert ws.read("loans").count() == 3


def test_changed_file_changes_the_book(spark, data_root, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    rows = spark.read.parquet(f"{data_root}/sf0.001/loan_records.parquet")
    delivered = str(source / "loan_records.parquet")
    rows.limit(20).coalesce(1).write.parquet(delivered)
    assert loading.loan_book(spark, str(source)).count() == 20
    rows.limit(50).coalesce(1).write.mode("overwrite").parquet(delivered)
    assert loading.loan_book(spark, str(source)).count() == 50


def test_stream_job_resumes_in_a_shared_folder(shared_session, data_root, tmp_path):
    spark, source = shared_session, tmp_path / "in"
    shutil.copytree(f"{data_root}/sf0.001", source)
    os.chmod(source, 0o755)
    first = streams.stream_latest_status_counts(spark, str(source)).collect()
    ws = streams._updates_workspace(spark, str(source))
    batches = os.listdir(f"{ws.root}/stream/changes")
    assert sorted(map(str, streams.stream_latest_status_counts(spark, str(source)).collect())) == sorted(map(str, first))
    assert os.listdir(f"{ws.root}/stream/changes") == batches


def test_tables_listing_and_empty_reads(spark):
    ws = Workspace.create(spark, "catalog")
    empty = ws.read_or_empty("loan_risk_scores", "id long, risk_score double")
    assert empty.count() == 0 and empty.columns == ["id", "risk_score"]
    ws.replace(spark.range(3), "b_table")
    ws.replace(spark.range(2), "a_table")
    assert ws.tables() == ["a_table", "b_table"]
    assert ws.read_or_empty("a_table", "id long").count() == 2
    ws.replace(spark.range(5), "a_table")
    assert ws.read("a_table").count() == 5


def test_runs_never_share_a_folder(spark):
    first, second = Workspace.create(spark, "run"), Workspace.create(spark, "run")
    assert first.root != second.root and first.database != second.database
    assert first.new_path("stage") != first.new_path("stage")
