-- Shipments and kilograms per creation month and mode, with the change from the previous month.
WITH shipment_times AS (
  SELECT * REPLACE (CAST(dateCreated AS TIMESTAMP) AS dateCreated, CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival, CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival, CAST(actualShipDate AS TIMESTAMP) AS actualShipDate, CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival, CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS revisedEstimatedTimeOfArrival, CAST(predictedTimeOfArrival AS TIMESTAMP) AS predictedTimeOfArrival, CAST(actualTimeOfArrival AS TIMESTAMP) AS actualTimeOfArrival)
  FROM shipments
),
g AS (
  SELECT date_trunc('month', CAST(dateCreated AS DATE)) AS m, transportMode, count(*) AS shipments,
         sum(CASE WHEN weightUnits = 'KG' THEN CAST(weight AS DOUBLE) WHEN weightUnits = 'LB' THEN CAST(weight AS DOUBLE) * 0.45359237 END) AS weight_kg
  FROM shipment_times WHERE dateCreated IS NOT NULL GROUP BY ALL
)
SELECT strftime(g.m, '%Y-%m') AS month, g.transportMode, CAST(g.shipments AS BIGINT) AS shipments, g.weight_kg,
       CAST(CASE WHEN g.m = min(g.m) OVER (PARTITION BY g.transportMode) THEN NULL
                 ELSE g.shipments - COALESCE(p.shipments, 0) END AS BIGINT) AS change
FROM g LEFT JOIN g p ON p.m = g.m - INTERVAL 1 MONTH AND p.transportMode IS NOT DISTINCT FROM g.transportMode
