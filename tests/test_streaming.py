"""Streams stopped and resumed must end where the batch jobs end."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskbook.operators import applications as app_ops
from riskbook.operators import book as book_ops
from riskbook.plans.modeling import load_model, trained_model
from riskbook.streaming.applications import ApplicationScoringStream
from riskbook.streaming.loan_updates import LoanUpdateStream


def _split_into_files(df, folder, parts, order):
    """Writes `df` as `parts` parquet files in arrival order (rows are ranked by `order`)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop_in(src, dst_folder, name):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, f), os.path.join(dst_folder, f"{name}-{f}"))


def test_application_stream_resumes_and_writes_once(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    requests = spark.read.parquet(f"{d}/loan_applications.parquet")
    staged = _split_into_files(requests, str(tmp_path / "staged"), 3, "received_at")
    source = tmp_path / "incoming"
    source.mkdir()
    model = load_model(trained_model(spark, d).path)
    stream = ApplicationScoringStream(
        spark, model, str(source), requests.schema, str(tmp_path / "out"), str(tmp_path / "ckpt"),
        max_files_per_trigger=1,
    )
    _drop_in(staged[0], str(source), "a")
    _drop_in(staged[1], str(source), "b")
    stream.run_available()
    first = stream.scores().count()
    # A request stored again after the restart, and the rest of the files.
    _drop_in(staged[0], str(source), "again")
    _drop_in(staged[2], str(source), "c")
    stream.run_available()
    stream.run_available()
    batch = app_ops.score_applications(app_ops.validate_applications(requests).where("valid"), model)
    got = sorted(map(tuple, stream.scores().collect()))
    assert first < len(got)
    assert got == sorted(map(tuple, batch.collect()))
    counts = {r.risk_segment: r.loan_count for r in stream.segment_counts().collect()}
    assert counts == {r.risk_segment: r["count"] for r in stream.scores().groupBy("risk_segment").count().collect()}
    rejected = app_ops.validate_applications(requests).where("NOT valid").select("request_id", "reason")
    assert sorted(map(tuple, stream.rejects().collect())) == sorted(map(tuple, rejected.collect()))


def test_update_stream_resumes_and_late_rows_lose(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{d}/loan_records.parquet")
    updates = spark.read.parquet(f"{d}/loan_updates.parquet")
    staged = _split_into_files(updates.withColumn("_pos", F.monotonically_increasing_id()),
                               str(tmp_path / "staged"), 4, "_pos")
    source = tmp_path / "incoming"
    source.mkdir()
    schema = updates.schema
    stream = LoanUpdateStream(spark, records, str(source), schema, str(tmp_path / "out"),
                              str(tmp_path / "ckpt"), max_files_per_trigger=1)
    # Newest extracts first, so older rows arrive late and must not win.
    for i in (3, 2):
        _drop_in(staged[i], str(source), f"p{i}")
    stream.run_available(status_counts=True)
    for i in (1, 0):
        _drop_in(staged[i], str(source), f"p{i}")
    _drop_in(staged[3], str(source), "again")
    stream.run_available(status_counts=True)
    expected = book_ops.merge_updates(book_ops.as_current(records), updates)
    got = stream.current()
    key = lambda r: str(r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)
    counts = {r.loan_status: r.loan_count for r in stream.status_counts().collect()}
    want = {r.loan_status: r["count"] for r in expected.groupBy("loan_status").count().collect()}
    assert counts == want
