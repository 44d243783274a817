"""Turn a high-risk probability into a credit score, grade and decision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score scale: probability 0 maps to 850 and probability 1 to 300.
SCORE_MAX = 850.0
SCORE_SPAN = 550.0

# Grade bands: upper probability bound (exclusive) of grades A to D; the rest is E.
GRADE_BANDS = [(0.2, "A"), (0.4, "B"), (0.6, "C"), (0.8, "D")]
TOP_GRADE = "E"

# Decision for each grade.
GRADE_DECISIONS = {"A": "Approve", "B": "Approve", "C": "Review", "D": "Review", "E": "Decline"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_score(p: Column | str) -> Column:
    """850 - 550 * p in double precision, truncated toward zero; NULL for NULL or NaN."""
    p = _col(p)
    return F.when(~F.isnan(p), (F.lit(SCORE_MAX) - p * SCORE_SPAN).cast("int"))


def risk_grade(p: Column | str) -> Column:
    """Grade A-E; a band edge belongs to the higher letter (0.2 is B, 0.8 is E)."""
    p = _col(p)
    expr = None
    for bound, grade in GRADE_BANDS:
        expr = F.when(p < bound, grade) if expr is None else expr.when(p < bound, grade)
    return expr.when(p.isNotNull() & ~F.isnan(p), TOP_GRADE)


def approval_recommendation(grade: Column | str) -> Column:
    """Approve for A and B, Review for C and D, Decline for E; NULL for NULL."""
    grade = _col(grade)
    expr = None
    for g, decision in GRADE_DECISIONS.items():
        expr = F.when(grade == g, decision) if expr is None else expr.when(grade == g, decision)
    return expr
