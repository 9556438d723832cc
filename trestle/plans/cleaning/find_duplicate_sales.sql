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
)
SELECT * FROM numbered WHERE row_num > 1 ORDER BY PropertyAddress NULLS FIRST
