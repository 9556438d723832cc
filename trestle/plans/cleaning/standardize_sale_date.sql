WITH standardized AS (
    SELECT * REPLACE (CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate),
           CAST(SaleDate AS DATE) AS SaleDateConverted
    FROM property_sales
)
SELECT * FROM standardized
