SELECT continent, MAX(CAST(NULLIF(trim(total_deaths), '') AS INTEGER)) AS total_death_count
FROM daily_outcomes
WHERE continent IS NOT NULL
GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
