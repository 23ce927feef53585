"""Default values for parameters shared across jobs."""

from datetime import date, datetime

# The business time that jobs run for. It is passed as a parameter rather than read from the
# system clock so that reruns are reproducible.
AS_OF = datetime(2026, 1, 1)

# Applicants up to this quantile of the application dates are "early"; the rest are "late".
SPLIT_QUANTILE = 0.7

# Monthly monitors use applicants who applied before this date as the baseline.
MONITORING_START = date(2024, 1, 1)

# The experiment that training runs are logged under.
EXPERIMENT = "credit-risk"

SEED = 42
