-- Per carrier: shipments, deliveries, on-time arrivals, mean delay in days, kilograms moved.
WITH shipment_times AS (
  SELECT * REPLACE (CAST(dateCreated AS TIMESTAMP) AS dateCreated, CAST(requestedTimeOfArrival AS TIMESTAMP) AS requestedTimeOfArrival, CAST(committedTimeOfArrival AS TIMESTAMP) AS committedTimeOfArrival, CAST(actualShipDate AS TIMESTAMP) AS actualShipDate, CAST(estimatedTimeOfArrival AS TIMESTAMP) AS estimatedTimeOfArrival, CAST(revisedEstimatedTimeOfArrival AS TIMESTAMP) AS revisedEstimatedTimeOfArrival, CAST(predictedTimeOfArrival AS TIMESTAMP) AS predictedTimeOfArrival, CAST(actualTimeOfArrival AS TIMESTAMP) AS actualTimeOfArrival)
  FROM shipments
)
SELECT carrierOrganizationIdentifier AS carrier, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(actualTimeOfArrival) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE actualTimeOfArrival IS NOT NULL AND committedTimeOfArrival IS NOT NULL AND actualTimeOfArrival <= committedTimeOfArrival) AS BIGINT) AS on_time,
       avg(greatest(CAST(actualTimeOfArrival AS DATE) - CAST(committedTimeOfArrival AS DATE), 0)) FILTER (WHERE actualTimeOfArrival IS NOT NULL AND committedTimeOfArrival IS NOT NULL) AS avg_delay_days,
       sum(CASE WHEN weightUnits = 'KG' THEN CAST(weight AS DOUBLE) WHEN weightUnits = 'LB' THEN CAST(weight AS DOUBLE) * 0.45359237 END) AS weight_kg
FROM shipment_times WHERE carrierOrganizationIdentifier IS NOT NULL GROUP BY carrierOrganizationIdentifier
