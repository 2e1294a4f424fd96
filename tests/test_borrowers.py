import random

from riskbook.operators import borrowers

COLUMNS = "id long, emp_title string, emp_length string, addr_state string, zip_code string, issue_d string, annual_inc string, home_ownership string, loan_amnt string, loan_status string"


def made_up_loans(people: int, returning: int) -> list[tuple]:
    """Loans of invented people, a third of them in one place; the first few return."""
    draw = random.Random(5)
    rows = []
    for k in range(people):
        place = ("TX", "001xx") if k % 3 == 0 else (draw.choice(["CA", "NY", "FL"]), f"{draw.randrange(100):03}xx")
        job, home, income, years = f"job {draw.randrange(80)}", draw.choice(["RENT", "OWN"]), 20_000 + 100 * draw.randrange(900), draw.randrange(1, 7)
        rows.append((k, job, f"{years} years", *place, "Mar-2015", str(income), home, "1000", "Fully Paid"))
        if k < returning:
            other_home = "MORTGAGE" if k % 5 == 0 else home
            rows.append((k + people, f" {job.upper()}", f"{years + 2} years", *place, "2017-03-01", f"{income}.0", other_home, "500", "Current"))
    return rows


def test_returning_borrowers_are_found_and_strangers_are_not(spark):
    loans = spark.createDataFrame(made_up_loans(3000, 300), COLUMNS)
    found = {(r.id, r.other_id) for r in borrowers.linked_loans(loans).collect()}
    right = {(k, k + 3000) for k in range(300)}
    assert len(found & right) >= 0.9 * len(right)
    assert len(found - right) <= 0.02 * len(found)


def test_strangers_alone_are_not_linked(spark):
    loans = spark.createDataFrame(made_up_loans(3000, 0), COLUMNS)
    assert borrowers.linked_loans(loans).count() <= 3


def test_chains_of_links_are_one_borrower(spark):
    loans = spark.range(1, 41)
    links = [(k, k + 1, 1.0) for k in range(3, 30)] + [(35, 40, 1.0), (33, 40, 1.0)]
    ids = {r.id: r.borrower_id for r in borrowers.borrower_ids(loans, spark.createDataFrame(links, "id long, other_id long, probability double")).collect()}
    assert ids == {k: 3 if 3 <= k <= 30 else 33 if k in (33, 35, 40) else k for k in range(1, 41)}


def test_totals_of_lines_that_say_nothing(spark):
    nothing = [(k, None, "n/a", None, "", "NaN", "none?", None, "100" if k else None, "Current" if k == 1 else None) for k in range(3)]
    rows = borrowers.borrower_totals(spark.createDataFrame(nothing, COLUMNS)).orderBy("borrower_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0, 0.0, 0.0), (1, 1, 1, 100.0, 100.0), (2, 1, 0, 100.0, 0.0)]
    assert borrowers.borrower_totals(spark.createDataFrame([], COLUMNS)).count() == 0
