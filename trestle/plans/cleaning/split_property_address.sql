SELECT *,
       CASE WHEN strpos(PropertyAddress, ',') > 0
                THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
                ELSE PropertyAddress END AS PropertySplitAddress,
           CASE WHEN strpos(PropertyAddress, ',') > 0
                THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertySplitCity
FROM property_sales
