"""Running vaccine doses as a view that outlives the session which stored it."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from trestle.sources import DAILY_DOSES, DAILY_OUTCOMES, store_view, table_path, table_statement

LASTING_VIEW = "running_vaccine_doses"

# The window runs over one row per location and day, since all pairs of a day share its total.
_STATEMENT = """
WITH outcomes AS (SELECT * FROM ({outcomes}) WHERE continent IS NOT NULL),
doses AS (SELECT *, CAST(NULLIF(TRIM(new_vaccinations), '') AS BIGINT) AS given FROM ({doses})),
reported AS (SELECT location, date, COUNT(*) AS reports FROM outcomes GROUP BY location, date),
vaccinated AS (SELECT location, date, SUM(given) AS given FROM doses GROUP BY location, date),
running AS (
    SELECT location, date, SUM(reports * given) OVER (PARTITION BY location ORDER BY date) AS total
    FROM reported JOIN vaccinated USING (location, date)
)
SELECT continent, location, date, population, new_vaccinations, total AS rolling_people_vaccinated
FROM outcomes JOIN doses USING (location, date) JOIN running USING (location, date)
"""


def store_coverage_view(spark: SparkSession, root: str | os.PathLike, name: str = LASTING_VIEW) -> None:
    """Store the running doses of the tables in ``root`` as view ``name``, replacing an older one.

    The view holds the rows of ``jobs.running_doses``. It reads the files anew each
    time, so rows that the tables gain later appear in it.
    """
    outcomes = table_statement(spark, table_path(root, "daily_outcomes"), DAILY_OUTCOMES)
    doses = table_statement(spark, table_path(root, "daily_doses"), DAILY_DOSES)
    store_view(spark, name, _STATEMENT.format(outcomes=outcomes, doses=doses))
