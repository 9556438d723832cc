WITH staged AS (
    SELECT o.continent, o.location,
           CAST(o.date AS TIMESTAMP) AS date,
           CAST(o.population AS DECIMAL(18, 0)) AS population,
           CAST(NULLIF(trim(d.new_vaccinations), '') AS DECIMAL(18, 0)) AS new_vaccinations,
           CAST(CAST(SUM(CAST(NULLIF(trim(d.new_vaccinations), '') AS BIGINT)) OVER (
           PARTITION BY o.location ORDER BY o.date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS DECIMAL(18, 0)) AS rolling_people_vaccinated
    FROM daily_outcomes AS o
    JOIN daily_doses AS d ON o.location = d.location AND o.date = d.date
)
SELECT *,
       CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS percent_vaccinated
FROM staged
