-- Every raw plan row with its planning cycle and product, location and full-calendar date keys.
WITH bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedShipDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(plannedShipDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(requestedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(actualShipDate AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(estimatedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(predictedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
    UNION ALL SELECT startDate FROM supply_plans
  ) WHERE d IS NOT NULL),
full_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fullDate FROM bounds WHERE lo IS NOT NULL),
dim_date_full AS (SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM full_days),
dim_product AS (SELECT CAST(row_number() OVER (ORDER BY partNumber) AS BIGINT) AS productKey, partNumber FROM products),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier FROM locations)
SELECT p.productKey, l.locationKey, d.dateKey AS startDateKey, s.duration, s.planParentType, s.planType, s.quantity,
       s.quantityUnits, s.planningCycle, s.source, s.sourceLink
FROM supply_plans s
LEFT JOIN dim_product p ON s.partNumber = p.partNumber
LEFT JOIN dim_location l ON s.locationIdentifier = l.locationIdentifier
LEFT JOIN dim_date_full d ON s.startDate = d.fullDate
