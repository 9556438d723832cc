-- Rounding goes through the shortest decimal text of the double, then to two places.
SELECT location, date, total_cases, total_deaths,
       concat(CAST(COALESCE(CAST(CAST(
           CAST(CAST(NULLIF(trim(total_deaths), '') AS BIGINT) AS DOUBLE) / NULLIF(CAST(CAST(NULLIF(trim(total_cases), '') AS BIGINT) AS DOUBLE), 0) * 100
       AS VARCHAR) AS DECIMAL(38, 2)), CAST(0 AS DECIMAL(38, 2))) AS VARCHAR), '%') AS death_percentage
FROM daily_outcomes
WHERE location ILIKE '%malta%'
  AND continent IS NOT NULL
ORDER BY location, date
