-- Per carrier: how close predicted arrivals came to actual arrivals, in hours.
WITH shipment_times AS (
  SELECT * REPLACE (CAST(dateCreated AS TIMESTAMP) AS dateCreated, CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival, CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival, CAST(actualShipDate AS TIMESTAMP) AS actualShipDate, CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival, CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS revisedEstimatedTimeOfArrival, CAST(predictedTimeOfArrival AS TIMESTAMP) AS predictedTimeOfArrival, CAST(actualTimeOfArrival AS TIMESTAMP) AS actualTimeOfArrival)
  FROM shipments
),
e AS (
  SELECT carrierOrganizationIdentifier AS carrier, abs(epoch_us(actualTimeOfArrival) - epoch_us(predictedTimeOfArrival)) / 3600000000.0 AS err
  FROM shipment_times
  WHERE carrierOrganizationIdentifier IS NOT NULL AND predictedTimeOfArrival IS NOT NULL AND actualTimeOfArrival IS NOT NULL
)
SELECT carrier, CAST(count(*) AS BIGINT) AS evaluated, avg(err) AS mean_abs_error_hours,
       CAST(count(*) FILTER (WHERE err <= 24) AS BIGINT) AS within_24h
FROM e GROUP BY carrier
