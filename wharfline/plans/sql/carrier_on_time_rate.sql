-- Per carrier, arrivals from 2025-01-01 up to 2025-07-01 and the share no later than committed.
WITH s AS (
  SELECT carrierOrganizationIdentifier AS carrier, CAST(actualTimeOfArrival AS TIMESTAMP) AS a, CAST(committedTimeOfArrival AS TIMESTAMP) AS c
  FROM shipments WHERE carrierOrganizationIdentifier IS NOT NULL AND actualTimeOfArrival IS NOT NULL
)
SELECT carrier, CAST(count(*) AS BIGINT) AS delivered, CAST(count(*) FILTER (WHERE c IS NOT NULL AND a <= c) AS BIGINT) AS on_time,
       count(*) FILTER (WHERE c IS NOT NULL AND a <= c) / count(*) AS on_time_rate
FROM s WHERE CAST(a AS DATE) >= DATE '2025-01-01' AND CAST(a AS DATE) < DATE '2025-07-01' GROUP BY carrier
