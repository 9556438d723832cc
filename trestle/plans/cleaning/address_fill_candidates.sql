SELECT a.ParcelID, a.PropertyAddress,
       b.ParcelID AS peer_key, b.PropertyAddress AS peer_value,
       COALESCE(a.PropertyAddress, b.PropertyAddress) AS filled_value
FROM property_sales AS a
JOIN property_sales AS b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
