-- Locations with standardized city and country and the region most reported by inbound shipments.
WITH r AS (
  SELECT shipToLocationIdentifier AS site, upper(NULLIF(trim(currentRegion), '')) AS region, count(*) AS n
  FROM shipments WHERE shipToLocationIdentifier IS NOT NULL GROUP BY ALL
),
seen AS (SELECT site, CAST(sum(n) AS BIGINT) AS shipments_seen FROM r GROUP BY site),
top AS (
  SELECT site, region FROM r WHERE region IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY n DESC, region) = 1
)
SELECT l.locationIdentifier, upper(NULLIF(trim(l.city), '')) AS city, upper(NULLIF(trim(l.country), '')) AS country,
       t.region, COALESCE(s.shipments_seen, 0) AS shipments_seen
FROM locations l LEFT JOIN seen s ON l.locationIdentifier = s.site LEFT JOIN top t ON l.locationIdentifier = t.site
