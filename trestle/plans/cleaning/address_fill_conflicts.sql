SELECT ParcelID,
       COUNT(*) FILTER (WHERE PropertyAddress IS NULL) AS null_rows,
       COUNT(DISTINCT PropertyAddress) AS donor_values,
       MIN(PropertyAddress) AS filled_value
FROM property_sales
GROUP BY ParcelID
HAVING COUNT(*) FILTER (WHERE PropertyAddress IS NULL) > 0
