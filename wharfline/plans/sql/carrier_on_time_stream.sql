-- Per carrier over all shipments: delivered and on-time counts and their ratio.
WITH s AS (
  SELECT carrierOrganizationIdentifier AS carrier, CAST(actualTimeOfArrival AS TIMESTAMP) AS a, CAST(committedTimeOfArrival AS TIMESTAMP) AS c
  FROM shipments WHERE carrierOrganizationIdentifier IS NOT NULL
)
SELECT carrier, CAST(count(a) AS BIGINT) AS delivered, CAST(count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL AND a <= c) AS BIGINT) AS on_time,
       CASE WHEN count(a) > 0 THEN count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL AND a <= c) / count(a) END AS on_time_rate
FROM s GROUP BY carrier
