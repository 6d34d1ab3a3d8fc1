-- Stock quantity with a missing quantity counted as zero.
SELECT partNumber, locationIdentifier, inventoryType, quantity,
       CASE WHEN quantity IS NULL THEN 0 ELSE quantity END AS clean_quantity
FROM inventory_positions
