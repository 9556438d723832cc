WITH counted AS (
    SELECT location, population, CAST(NULLIF(trim(total_cases), '') AS BIGINT) AS cases
    FROM daily_outcomes
    WHERE continent IS NOT NULL
)
SELECT location, population,
       MAX(cases) AS highest_infection_count,
       MAX(CAST(cases AS DOUBLE) / NULLIF(population, 0)) * 100 AS percent_population_infected
FROM counted
GROUP BY location, population
HAVING MAX(CAST(cases AS DOUBLE) / NULLIF(population, 0)) * 100 >= 60
ORDER BY percent_population_infected DESC
