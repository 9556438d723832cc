SELECT SoldAsVacant, COUNT(SoldAsVacant) AS Count
FROM property_sales
GROUP BY SoldAsVacant
ORDER BY Count
