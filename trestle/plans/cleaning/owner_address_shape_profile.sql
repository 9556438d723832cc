SELECT CAST(CASE WHEN OwnerAddress IS NOT NULL THEN len(string_split(replace(OwnerAddress, '.', ','), ',')) END AS INTEGER) AS parts,
       COUNT(*) AS addresses
FROM property_sales
GROUP BY 1
