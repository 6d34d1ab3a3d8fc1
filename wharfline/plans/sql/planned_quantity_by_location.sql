-- Planned quantity per location name and unit, plans starting 2025-01-01..2025-01-31 on an order day.
WITH order_days AS (
  SELECT DISTINCT d AS fullDate FROM (
    SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) FROM purchase_orders
  ) WHERE d IS NOT NULL
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM order_days
),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier, locationName FROM locations)
SELECT l.locationName, CAST(SUM(p.quantity) AS BIGINT) AS total_quantity, p.quantityUnits
FROM supply_plans p
JOIN dim_date d ON p.startDate = d.fullDate
JOIN dim_location l ON p.locationIdentifier = l.locationIdentifier
WHERE d.fullDate BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY l.locationName, p.quantityUnits
ORDER BY total_quantity DESC NULLS FIRST, l.locationName ASC NULLS LAST, p.quantityUnits ASC NULLS LAST
