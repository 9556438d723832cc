SELECT o.continent, o.location, o.date, o.population, d.new_vaccinations,
       CAST(SUM(CAST(NULLIF(trim(d.new_vaccinations), '') AS BIGINT)) OVER (
           PARTITION BY o.location ORDER BY o.date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
FROM daily_outcomes AS o
JOIN daily_doses AS d ON o.location = d.location AND o.date = d.date
WHERE o.continent IS NOT NULL
