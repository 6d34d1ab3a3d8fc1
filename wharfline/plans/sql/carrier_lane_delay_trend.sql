-- Monthly mean arrival delay per carrier and lane, with the change from the lane's previous month.
WITH d AS (
  SELECT carrierOrganizationIdentifier AS carrier, shipFromLocationIdentifier, shipToLocationIdentifier,
         CAST(actualTimeOfArrival AS TIMESTAMP) AS arrived, CAST(committedTimeOfArrival AS TIMESTAMP) AS committed
  FROM shipments
),
m AS (
  SELECT carrier, shipFromLocationIdentifier, shipToLocationIdentifier, strftime(arrived, '%Y-%m') AS month, count(*) AS shipments,
         avg(greatest(date_diff('day', CAST(committed AS DATE), CAST(arrived AS DATE)), 0)) AS avg_delay_days
  FROM d WHERE carrier IS NOT NULL AND arrived IS NOT NULL AND committed IS NOT NULL GROUP BY ALL
)
SELECT *, lag(month) OVER w AS previous_month, avg_delay_days - lag(avg_delay_days) OVER w AS change
FROM m WINDOW w AS (PARTITION BY carrier, shipFromLocationIdentifier, shipToLocationIdentifier ORDER BY month)
