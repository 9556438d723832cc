SELECT s.UniqueID, s.ParcelID, s.SaleDate, s.OwnerName, COALESCE(s.OwnerAddress, d.donor) AS OwnerAddress
FROM owner_sales s
LEFT JOIN (SELECT ParcelID, OwnerName, MIN(OwnerAddress) AS donor
           FROM owner_sales
           GROUP BY ParcelID, OwnerName) d
  ON s.ParcelID = d.ParcelID AND s.OwnerName = d.OwnerName
