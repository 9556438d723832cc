SELECT upper(trim(LandUse)) AS land_use,
       COUNT(*) AS sales,
       COUNT(DISTINCT LandUse) AS spellings
FROM property_sales
GROUP BY upper(trim(LandUse))
