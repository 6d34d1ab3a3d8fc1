-- Transit days per lane and transport mode for shipped and delivered shipments.
WITH shipment_times AS (
  SELECT * REPLACE (CAST(dateCreated AS TIMESTAMP) AS dateCreated, CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival, CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival, CAST(actualShipDate AS TIMESTAMP) AS actualShipDate, CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival, CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS revisedEstimatedTimeOfArrival, CAST(predictedTimeOfArrival AS TIMESTAMP) AS predictedTimeOfArrival, CAST(actualTimeOfArrival AS TIMESTAMP) AS actualTimeOfArrival)
  FROM shipments
),
t AS (
  SELECT *, (epoch_us(actualTimeOfArrival) - epoch_us(actualShipDate)) / 86400000000.0 AS transit
  FROM shipment_times WHERE actualShipDate IS NOT NULL AND actualTimeOfArrival IS NOT NULL
)
SELECT shipFromLocationIdentifier, shipToLocationIdentifier, transportMode, CAST(count(*) AS BIGINT) AS shipments,
       avg(transit) AS avg_transit_days, max(transit) AS max_transit_days
FROM t GROUP BY ALL
