WITH standardized AS (SELECT * FROM property_sales),
filled AS (
    SELECT s.* REPLACE (COALESCE(s.PropertyAddress, d.donor) AS PropertyAddress)
    FROM standardized AS s
    LEFT JOIN (
        SELECT ParcelID, MIN(PropertyAddress) AS donor FROM property_sales GROUP BY ParcelID
    ) AS d ON s.ParcelID = d.ParcelID
)
SELECT * FROM filled
