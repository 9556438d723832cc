WITH given AS (
    SELECT DISTINCT location, date, TRY_CAST(NULLIF(TRIM(new_vaccinations), '') AS BIGINT) AS doses
    FROM daily_doses
), per_day AS (
    SELECT location, date, SUM(SUM(doses)) OVER (PARTITION BY location ORDER BY date) AS total
    FROM given
    GROUP BY location, date
), covered AS (
    SELECT o.new_cases, o.new_deaths, o.population, COALESCE(d.total, 0) AS total
    FROM (SELECT * FROM daily_outcomes
          WHERE continent IS NOT NULL AND ISFINITE(population) AND population > 0) o
    ASOF LEFT JOIN per_day d ON o.location = d.location AND o.date >= d.date
)
SELECT CAST(FLOOR(total * 10.0::DOUBLE / population) * 10 AS BIGINT) AS coverage_band,
       COUNT(*) AS location_days,
       SUM(new_cases) AS total_cases,
       SUM(new_deaths) AS total_deaths,
       SUM(new_deaths) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM covered
GROUP BY 1
