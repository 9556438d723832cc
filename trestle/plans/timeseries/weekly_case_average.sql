WITH latest AS (
    SELECT continent, location, date, new_cases, new_deaths
    FROM outcome_reports
    QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT location, date, new_cases, new_deaths,
       AVG(new_cases) OVER week AS new_cases_avg,
       AVG(new_deaths) OVER week AS new_deaths_avg
FROM latest
WHERE continent IS NOT NULL
WINDOW week AS (PARTITION BY location ORDER BY date
                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
