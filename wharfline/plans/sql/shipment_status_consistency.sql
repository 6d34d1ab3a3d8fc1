-- Shipments per standardized status, with and without an actual arrival.
SELECT upper(trim(status)) AS status, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(actualTimeOfArrival) AS BIGINT) AS with_arrival,
       CAST(count(*) - count(actualTimeOfArrival) AS BIGINT) AS without_arrival
FROM shipments GROUP BY 1
