SELECT location, date, total_cases, new_cases, total_deaths, population
FROM daily_outcomes
WHERE continent IS NOT NULL
ORDER BY location, date
