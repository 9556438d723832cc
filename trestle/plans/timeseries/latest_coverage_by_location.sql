WITH running AS (
    SELECT o.location, o.date, o.population,
           CAST(SUM(CAST(NULLIF(trim(d.new_vaccinations), '') AS BIGINT)) OVER (
           PARTITION BY o.location ORDER BY o.date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
    FROM daily_outcomes AS o
    JOIN daily_doses AS d ON o.location = d.location AND o.date = d.date
    WHERE o.continent IS NOT NULL
),
latest AS (SELECT location, MAX(date) AS date FROM running GROUP BY location)
SELECT DISTINCT r.location, r.date, r.rolling_people_vaccinated,
       CAST(r.rolling_people_vaccinated AS DOUBLE) / NULLIF(r.population, 0) * 100 AS percent_vaccinated
FROM running AS r
JOIN latest AS l ON r.location = l.location AND r.date = l.date
