-- Planned quantity for the 90 days from 2025-07-01 against on-hand stock, per part, location and unit.
WITH p AS (
  SELECT partNumber, locationIdentifier, quantityUnits, CAST(sum(quantity) AS BIGINT) AS planned_quantity, 1 AS in_plan
  FROM supply_plans WHERE startDate >= DATE '2025-07-01' AND startDate < DATE '2025-07-01' + INTERVAL 90 DAY GROUP BY ALL
),
h AS (
  SELECT partNumber, locationIdentifier, quantityUnits, CAST(sum(quantity) AS BIGINT) AS on_hand_quantity
  FROM (SELECT DISTINCT * FROM inventory_positions) WHERE inventoryType = 'ON_HAND' GROUP BY ALL
),
j AS (
  SELECT p.*, h.partNumber AS hp, h.locationIdentifier AS hl, h.quantityUnits AS hu, h.on_hand_quantity
  FROM p FULL JOIN h ON p.partNumber IS NOT DISTINCT FROM h.partNumber AND p.locationIdentifier IS NOT DISTINCT FROM h.locationIdentifier AND p.quantityUnits IS NOT DISTINCT FROM h.quantityUnits
)
SELECT CASE WHEN in_plan IS NOT NULL THEN partNumber ELSE hp END AS partNumber,
       CASE WHEN in_plan IS NOT NULL THEN locationIdentifier ELSE hl END AS locationIdentifier,
       CASE WHEN in_plan IS NOT NULL THEN quantityUnits ELSE hu END AS quantityUnits,
       planned_quantity, on_hand_quantity
FROM j
