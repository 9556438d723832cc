SELECT *,
       CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-3], '') END AS OwnerSplitAddress,
           CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-2], '') END AS OwnerSplitCity,
           CASE WHEN len(string_split(replace(OwnerAddress, '.', ','), ',')) <= 4 THEN NULLIF(string_split(replace(OwnerAddress, '.', ','), ',')[-1], '') END AS OwnerSplitState
FROM property_sales
