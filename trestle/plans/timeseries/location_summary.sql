WITH counted AS (
    SELECT location, population, CAST(NULLIF(trim(total_cases), '') AS BIGINT) AS cases, CAST(NULLIF(trim(total_deaths), '') AS BIGINT) AS deaths
    FROM daily_outcomes
    WHERE continent IS NOT NULL
),
peaks AS (
    SELECT location,
           MAX(cases) AS highest_infection_count,
           MAX(deaths) AS total_death_count,
           MAX(CAST(cases AS DOUBLE) / NULLIF(population, 0)) * 100 AS percent_population_infected
    FROM counted
    GROUP BY location
),
running AS (
    SELECT o.location, o.date, o.population,
           CAST(SUM(CAST(NULLIF(trim(d.new_vaccinations), '') AS BIGINT)) OVER (
           PARTITION BY o.location ORDER BY o.date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
    FROM daily_outcomes AS o
    JOIN daily_doses AS d ON o.location = d.location AND o.date = d.date
    WHERE o.continent IS NOT NULL
),
latest AS (
    SELECT DISTINCT r.location,
           CAST(r.rolling_people_vaccinated AS DOUBLE) / NULLIF(r.population, 0) * 100 AS latest_percent_vaccinated
    FROM running AS r
    JOIN (SELECT location, MAX(date) AS date FROM running GROUP BY location) AS l
      ON r.location = l.location AND r.date = l.date
)
SELECT p.location, p.highest_infection_count, p.total_death_count, p.percent_population_infected,
       l.latest_percent_vaccinated
FROM peaks AS p
LEFT JOIN latest AS l ON p.location = l.location
