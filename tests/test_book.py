import pytest
from pyspark.sql import functions as F

from riskbook.operators import book as ops
from riskbook.plans import book
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (book.dedupe_loan_records, book.DEDUPE_LOAN_RECORDS_SQL, False),
    (book.upsert_loan_updates, book.UPSERT_LOAN_UPDATES_SQL, False),
    (book.current_risk_by_grade, book.CURRENT_RISK_BY_GRADE_SQL, True),
    (book.quarantine_loan_lines, book.QUARANTINE_LOAN_LINES_SQL, False),
    (book.ingest_loan_file_capped, book.INGEST_LOAN_FILE_CAPPED_SQL, False),
    (book.read_loan_csv, book.READ_LOAN_CSV_SQL, False),
    (book.data_quality_suite, book.DATA_QUALITY_SUITE_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES)
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    assert_matches(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job, sql, ordered", CASES)
def test_odd_tables(spark, odd_dir, job, sql, ordered):
    assert_matches(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_merge_is_order_free_and_idempotent(spark, sf_dir):
    records = ops.as_current(spark.read.parquet(f"{sf_dir}/loan_records.parquet"))
    updates = spark.read.parquet(f"{sf_dir}/loan_updates.parquet")
    once = ops.merge_updates(records, updates)
    twice = ops.merge_updates(once, updates.orderBy(F.rand(7)))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_first_lines_keeps_stored_order(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(0, 50, numPartitions=3).write.parquet(path)
    df = spark.read.parquet(path)
    got = [r.id for r in book.first_lines(df, 20).collect()]
    files = sorted({r[0] for r in df.select("_metadata.file_path").collect()})
    stored = []
    for f in files:
        stored += [r.id for r in spark.read.parquet(f).collect()]
    assert sorted(got) == sorted(stored[:20])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_quartiles_rank_error(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = book.approx_amount_quartiles(spark, folder).collect()
    _, rows = duckdb_rows(folder, book.with_fact_loans(
        "SELECT grade, loan_amnt FROM fact_loans WHERE grade IS NOT NULL AND loan_amnt IS NOT NULL"))
    by_grade = {}
    for g, x in rows:
        by_grade.setdefault(g, []).append(x)
    assert {r.grade for r in got} == set(by_grade)
    for r in got:
        xs = sorted(by_grade[r.grade])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            pos = [i for i, x in enumerate(xs) if x == v]
            # The nearest whole position is right where none lies within the bound.
            nearest = abs(round(p * (n - 1)) - p * (n - 1))
            assert pos and min(abs(i - p * (n - 1)) for i in pos) <= max(0.01 * n, nearest)


def test_csv_scan_reads_text_and_fails_early(spark, tmp_path):
    from riskbook.sources.csv_files import csv_scan

    path = tmp_path / "loans.csv"
    # Made-up rows: a padded term, a quoted comma and a quoted line break.
    path.write_text('loan_amnt,term,note\n100, 36 months,"a, b"\n200, 60 months,"x\ny"\n')
    rows = csv_scan(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("100", " 36 months", "a, b"), ("200", " 60 months", "x\ny")]
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, str(tmp_path / "absent.csv"))


def test_first_lines_of_csv_files(spark, tmp_path):
    from riskbook.sources.csv_files import csv_scan, csv_scan_head

    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up files; the quoted line break keeps one record on two lines.
    (folder / "a.csv").write_text('n,note\n1,x\n2,"y\nz"\n3,w\n')
    (folder / "b.csv").write_text("n,note\n4,v\n5,u\n")
    rows = csv_scan(spark, str(folder))
    assert [r.n for r in csv_scan_head(spark, str(folder), 4).collect()] == ["1", "2", "3", "4"]
    assert sorted(r.n for r in book.first_lines(rows, 10).collect()) == ["1", "2", "3", "4", "5"]
    assert book.first_lines(rows, 0).count() == 0
