WITH latest AS (
    SELECT location, date, new_cases, TRY_CAST(NULLIF(TRIM(total_cases), '') AS BIGINT) AS total
    FROM outcome_reports
    QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC, report_id DESC) = 1
), totals AS (
    SELECT location, date, total,
           LAG(date) OVER by_day AS previous_date, LAG(total) OVER by_day AS previous_total
    FROM latest
    WHERE total IS NOT NULL
    WINDOW by_day AS (PARTITION BY location ORDER BY date)
), compared AS (
    SELECT t.location, t.date, t.previous_date, t.total AS reported_total,
           t.previous_total + SUM(l.new_cases) AS expected_total
    FROM totals t JOIN latest l
      ON l.location = t.location AND l.date > t.previous_date AND l.date <= t.date
    WHERE ISFINITE(l.new_cases)
    GROUP BY t.location, t.date, t.previous_date, t.total, t.previous_total
    HAVING COUNT(*) = t.date - t.previous_date
)
SELECT *, reported_total - expected_total AS difference
FROM compared
WHERE ABS(reported_total - expected_total) >= 0.5
