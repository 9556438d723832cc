SELECT *
FROM daily_outcomes
WHERE continent IS NOT NULL
ORDER BY location, date
