SELECT location, date, CAST(NULLIF(trim(new_vaccinations), '') AS BIGINT) AS new_vaccinations
FROM daily_doses
WHERE new_vaccinations IS NULL
   OR trim(new_vaccinations) = ''
   OR (regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
       AND TRY_CAST(trim(new_vaccinations) AS BIGINT) IS NOT NULL)
