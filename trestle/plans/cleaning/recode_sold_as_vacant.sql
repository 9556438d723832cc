SELECT * REPLACE (CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
                WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
                ELSE SoldAsVacant END AS SoldAsVacant)
FROM property_sales
