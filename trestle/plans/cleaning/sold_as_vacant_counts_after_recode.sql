WITH recoded AS (
    SELECT CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
                WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
                ELSE SoldAsVacant END AS SoldAsVacant
    FROM property_sales
)
SELECT SoldAsVacant, COUNT(SoldAsVacant) AS Count
FROM recoded
GROUP BY SoldAsVacant
ORDER BY Count
