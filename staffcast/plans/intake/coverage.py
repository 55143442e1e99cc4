"""Monthly coverage of the source tables, used to choose the panel's cutoff month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.sources.tables import Inputs, read_sql
from staffcast.study import DEFAULT_STUDY, Study

_MONTH_CALENDAR_SQL = """
WITH calendar AS (
    SELECT explode(:periods) AS post_pd
), requests AS (
    SELECT year(date_created) * 100 + month(date_created) AS post_pd,
           count(*) AS n_requests, count(DISTINCT dept) AS asking_departments
    FROM hiring_requests
    GROUP BY 1
), productivity AS (
    SELECT post_pd, count(*) AS n_rows, count(DISTINCT dept_name) AS reporting_departments
    FROM provider_productivity
    WHERE post_pd BETWEEN array_min(:periods) AND array_max(:periods)
    GROUP BY post_pd
)
SELECT post_pd,
       coalesce(n_requests, 0) AS n_requests,
       coalesce(asking_departments, 0) AS asking_departments,
       coalesce(n_rows, 0) AS n_rows,
       coalesce(reporting_departments, 0) AS reporting_departments,
       post_pd <= :last_month AS in_panel
FROM calendar
LEFT JOIN requests USING (post_pd)
LEFT JOIN productivity USING (post_pd)
"""


def month_calendar(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count requests and productivity rows for each study month to validate the panel's cutoff."""
    query_params = {
        "periods": study.training_calendar.periods,
        "last_month": study.last_month,
    }
    return read_sql(spark, data, _MONTH_CALENDAR_SQL, query_params)
