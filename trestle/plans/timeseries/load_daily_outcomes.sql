SELECT iso_code, continent, location, date, population,
       CAST(NULLIF(trim(total_cases), '') AS BIGINT) AS total_cases, new_cases,
       CAST(NULLIF(trim(total_deaths), '') AS BIGINT) AS total_deaths, new_deaths
FROM daily_outcomes
WHERE (total_cases IS NULL OR trim(total_cases) = '' OR (regexp_full_match(trim(total_cases), '[+-]?[0-9]+') AND TRY_CAST(trim(total_cases) AS BIGINT) IS NOT NULL))
  AND (total_deaths IS NULL OR trim(total_deaths) = '' OR (regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') AND TRY_CAST(trim(total_deaths) AS BIGINT) IS NOT NULL))
