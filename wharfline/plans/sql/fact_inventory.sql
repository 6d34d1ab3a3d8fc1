-- fact_inventory: silver stock rows numbered, with product and location keys (NULL if unknown).
WITH dim_product AS (SELECT CAST(row_number() OVER (ORDER BY partNumber) AS BIGINT) AS productKey, partNumber FROM products),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier, locationName FROM locations),
i AS (
  SELECT partNumber, locationIdentifier, inventoryType, quantity, quantityUnits, value AS amount,
         valueCurrency AS currency, reservationOrders, daysOfSupply, shelfLife, reorderLevel,
         expectedLeadTime, quantityUpperThreshold, quantityLowerThreshold, daysOfSupplyUpperThreshold,
         daysOfSupplyLowerThreshold, plannerCode, velocityCode, inventoryParentType, class, segment
  FROM inventory_positions
),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY partNumber ASC NULLS LAST, locationIdentifier ASC NULLS LAST, inventoryType ASC NULLS LAST, quantity ASC NULLS LAST, quantityUnits ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, reservationOrders ASC NULLS LAST, daysOfSupply ASC NULLS LAST, shelfLife ASC NULLS LAST, reorderLevel ASC NULLS LAST, expectedLeadTime ASC NULLS LAST, quantityUpperThreshold ASC NULLS LAST, quantityLowerThreshold ASC NULLS LAST, daysOfSupplyUpperThreshold ASC NULLS LAST, daysOfSupplyLowerThreshold ASC NULLS LAST, plannerCode ASC NULLS LAST, velocityCode ASC NULLS LAST, inventoryParentType ASC NULLS LAST, class ASC NULLS LAST, segment ASC NULLS LAST) AS BIGINT) AS inventoryKey, * FROM i)
SELECT n.inventoryKey, p.productKey, l.locationKey, n.inventoryType, n.quantity, n.quantityUnits, n.amount, n.currency, n.reservationOrders, n.daysOfSupply, n.shelfLife, n.reorderLevel, n.expectedLeadTime, n.quantityUpperThreshold, n.quantityLowerThreshold, n.daysOfSupplyUpperThreshold, n.daysOfSupplyLowerThreshold, n.plannerCode, n.velocityCode, n.inventoryParentType, n.class, n.segment
FROM numbered n
LEFT JOIN dim_product p ON n.partNumber = p.partNumber
LEFT JOIN dim_location l ON n.locationIdentifier = l.locationIdentifier
