"""Business constants of the loan book, shared by every job."""

# Loan statuses that count as a historical default or serious delinquency.
# Matching is exact: other case, other text and null are not risky.
RISKY_STATUSES = ("Charged Off", "Default", "Late (31-120 days)", "Late (16-30 days)")

# Statuses of loans that are still being repaid.
REPAYING_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)")

# Text values that mean "no value" in delivered files (exact, case-sensitive).
MISSING_TOKENS = ("", "n/a", "N/A", "NA", "NaN", "nan", "NULL", "null", "None")

# Model inputs: four numbers and three categories, in this order.
NUMERIC_FEATURES = ("loan_amnt", "int_rate", "installment", "annual_inc")
CATEGORICAL_FEATURES = ("grade", "home_ownership", "term")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# The nine loan columns of a loan file, in load order.
LOAN_COLUMNS = (
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "loan_status",
)

# Columns of the typed fact_loans table written by the scheduled load.
FACT_COLUMNS = (
    "id",
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "issue_d",
    "loan_status",
)

# Risk segment names and the score cut points between them.
LOW_RISK, MEDIUM_RISK, HIGH_RISK = "Low Risk", "Medium Risk", "High Risk"
SEGMENT_CUTS = (20.0, 50.0)

# English month abbreviations accepted in 'Mon-YYYY' issue months.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)
