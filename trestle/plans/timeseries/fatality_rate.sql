SELECT location, date, total_cases, total_deaths,
       CAST(CAST(NULLIF(trim(total_deaths), '') AS BIGINT) AS DOUBLE) / NULLIF(CAST(CAST(NULLIF(trim(total_cases), '') AS BIGINT) AS DOUBLE), 0) * 100 AS death_percentage
FROM daily_outcomes
WHERE continent IS NOT NULL
ORDER BY location, date
