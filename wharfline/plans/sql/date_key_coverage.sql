-- Dated plan and shipment rows, and those whose day is not an order day.
WITH order_days AS (SELECT DISTINCT d FROM (SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(requestedShipDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(plannedShipDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) AS d FROM purchase_orders) WHERE d IS NOT NULL),
dated AS (
  SELECT 'supply_plans' AS table_name, 'startDate' AS column_name, startDate AS d FROM supply_plans
  UNION ALL SELECT 'shipments', 'dateCreated', CAST(CAST(dateCreated AS TIMESTAMP) AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'requestedTimeOfArrival', CAST(CAST(requestedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'committedTimeOfArrival', CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'actualShipDate', CAST(CAST(actualShipDate AS TIMESTAMP) AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'estimatedTimeOfArrival', CAST(CAST(estimatedTimeOfArrival AS TIMESTAMP) AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'predictedTimeOfArrival', CAST(COALESCE(CAST(predictedTimeOfArrival AS TIMESTAMP), TIMESTAMP '1970-01-01 00:00:00') AS DATE) FROM shipments
  UNION ALL SELECT 'shipments', 'actualTimeOfArrival', CAST(COALESCE(CAST(actualTimeOfArrival AS TIMESTAMP), TIMESTAMP '1970-01-01 00:00:00') AS DATE) FROM shipments
)
SELECT table_name, column_name, CAST(count(d) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE d NOT IN (SELECT d FROM order_days)) AS BIGINT) AS missing_key
FROM dated GROUP BY table_name, column_name
