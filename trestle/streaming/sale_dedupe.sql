WITH numbered AS (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY ParcelID, PropertyAddress, SalePrice, CAST(SaleDate AS DATE), LegalReference
               ORDER BY UniqueID) AS pick
    FROM property_sales
)
SELECT * EXCLUDE (pick) FROM numbered WHERE pick = 1
