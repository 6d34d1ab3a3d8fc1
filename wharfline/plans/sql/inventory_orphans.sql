-- Stock rows whose part or location is unknown (a NULL counts as unknown).
SELECT partNumber, locationIdentifier, inventoryType, quantity,
       CASE WHEN np AND nl THEN 'both' WHEN np THEN 'product' ELSE 'location' END AS missing
FROM (
  SELECT *, (partNumber IS NULL OR partNumber NOT IN (SELECT partNumber FROM products)) AS np,
            (locationIdentifier IS NULL OR locationIdentifier NOT IN (SELECT locationIdentifier FROM locations)) AS nl
  FROM inventory_positions
) WHERE np OR nl
