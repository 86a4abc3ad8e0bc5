"""Weekly cohorts worked out by hand."""

from behavio.plans import cohorts

MONDAY = 1_757_894_400  # 2025-09-15 00:00 UTC
WEEK = 7 * 86_400


def test_weeks_begin_on_monday_and_repeats_do_not_count(spark):
    rows = [(1, MONDAY), (1, MONDAY), (1, MONDAY + 2 * WEEK), (2, MONDAY + WEEK - 1), (3, MONDAY + WEEK), (3, MONDAY + WEEK + 5), (4, MONDAY - 1)]
    actions = spark.createDataFrame(rows, "userid long, actionTime long")
    got = sorted(tuple(r) for r in cohorts.weekly_cohorts(actions).collect())
    assert got == [(MONDAY - WEEK, 0, 1, 1, 1.0), (MONDAY, 0, 2, 2, 1.0), (MONDAY, 2, 2, 1, 0.5), (MONDAY + WEEK, 0, 1, 1, 1.0)]
    assert cohorts.weekly_cohorts(actions.limit(0)).count() == 0
