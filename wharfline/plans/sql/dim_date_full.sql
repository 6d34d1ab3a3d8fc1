-- Gap-free calendar from the earliest to the latest order, shipment or plan day.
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
dim_date_full AS (SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM full_days)
SELECT dateKey, fullDate, CAST(year(fullDate) AS INTEGER) AS year, CAST(quarter(fullDate) AS INTEGER) AS quarter,
       CAST(month(fullDate) AS INTEGER) AS month, CAST(day(fullDate) AS INTEGER) AS day,
       CAST(dayofweek(fullDate) AS INTEGER) AS dayOfWeek
FROM dim_date_full
