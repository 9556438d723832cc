SELECT * FROM property_sales ORDER BY ParcelID
