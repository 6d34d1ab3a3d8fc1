-- Days the stock on hand lasts at the demand planned for the 90 days from 2025-07-01.
WITH amounts AS (
  SELECT partNumber, locationIdentifier, quantityUnits, coalesce(quantity, 0) AS stock, 0 AS demand
  FROM (SELECT DISTINCT * FROM inventory_positions) WHERE inventoryType = 'ON_HAND'
  UNION ALL
  SELECT partNumber, locationIdentifier, quantityUnits, 0, coalesce(quantity, 0)
  FROM (SELECT DISTINCT * FROM supply_plans)
  WHERE planParentType = 'DEMAND' AND startDate >= DATE '2025-07-01' AND startDate < DATE '2025-07-01' + INTERVAL 90 DAY
)
SELECT partNumber, locationIdentifier, quantityUnits, CAST(sum(stock) AS BIGINT) AS on_hand_quantity,
       CAST(sum(demand) AS BIGINT) AS planned_demand,
       CASE WHEN sum(demand) <> 0 THEN sum(stock) / (sum(demand) / 90.0) END AS days_of_cover
FROM amounts GROUP BY ALL
