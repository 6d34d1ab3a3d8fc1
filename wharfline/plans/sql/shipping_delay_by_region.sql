-- Regions by mean arrival delay in days (floored at 0) over delivered shipments with a committed time.
WITH d AS (
  SELECT COALESCE(upper(NULLIF(trim(currentRegion), '')), 'UNKNOWN') AS region,
         greatest(CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE) - CAST(CAST(committedTimeOfArrival AS TIMESTAMP) AS DATE), 0) AS delay
  FROM shipments WHERE actualTimeOfArrival IS NOT NULL AND committedTimeOfArrival IS NOT NULL
)
SELECT region, CAST(count(*) AS BIGINT) AS shipments, CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_shipments,
       avg(delay) AS avg_delay_days
FROM d GROUP BY region ORDER BY avg_delay_days DESC, region
