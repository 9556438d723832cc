WITH standardized AS (
    SELECT * REPLACE (CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate),
           CAST(SaleDate AS DATE) AS SaleDateConverted
    FROM property_sales
),
filled AS (
    SELECT s.* REPLACE (COALESCE(s.PropertyAddress, d.donor) AS PropertyAddress)
    FROM standardized AS s
    LEFT JOIN (
        SELECT ParcelID, MIN(PropertyAddress) AS donor FROM property_sales GROUP BY ParcelID
    ) AS d ON s.ParcelID = d.ParcelID
),
numbered AS (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
               ORDER BY UniqueID) AS row_num
    FROM filled
),
split AS (
    SELECT * REPLACE (CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
                WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
                ELSE SoldAsVacant END AS SoldAsVacant),
           CASE WHEN strpos(PropertyAddress, ',') > 0
                THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
                ELSE PropertyAddress END AS PropertySplitAddress,
           CASE WHEN strpos(PropertyAddress, ',') > 0
                THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertySplitCity,
           CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-3], '') END AS OwnerSplitAddress,
           CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-2], '') END AS OwnerSplitCity,
           CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-1], '') END AS OwnerSplitState
    FROM numbered
    WHERE row_num = 1
)
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference, SoldAsVacant, OwnerName, Acreage,
       LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath, SaleDateConverted,
       PropertySplitAddress, PropertySplitCity, OwnerSplitAddress, OwnerSplitCity, OwnerSplitState
FROM split
