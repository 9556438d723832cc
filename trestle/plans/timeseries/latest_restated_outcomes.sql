SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths
FROM outcome_reports
QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC, report_id DESC) = 1
