-- Shipments with repaired values and the merged records that their identifiers match once trimmed and upper-cased.
WITH org AS (
  SELECT upper(trim(organizationIdentifier)) AS std, name FROM organizations
  QUALIFY row_number() OVER (
    PARTITION BY std
    ORDER BY CASE WHEN NULLIF(trim(name), '') IS NOT NULL THEN 0 ELSE 1 END,
             CASE WHEN organizationIdentifier = std THEN 0 ELSE 1 END, organizationIdentifier) = 1
),
site AS (SELECT DISTINCT upper(trim(locationIdentifier)) AS std FROM locations),
reported AS (
  SELECT upper(trim(shipToLocationIdentifier)) AS std, upper(trim(currentRegion)) AS region, count(*) AS n
  FROM shipments WHERE trim(currentRegion) <> '' GROUP BY ALL
),
region AS (SELECT std, region FROM reported QUALIFY row_number() OVER (PARTITION BY std ORDER BY n DESC, region) = 1),
modes AS (
  SELECT shipmentType, transportMode AS mode FROM (SELECT shipmentType, transportMode, count(*) AS n FROM shipments WHERE transportMode IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY shipmentType ORDER BY n DESC, transportMode) = 1
),
weights AS (SELECT shipmentType, weightUnits, avg(CAST(weight AS DOUBLE)) AS mean FROM shipments GROUP BY ALL)
SELECT s.shipmentIdentifier, v.std AS vendor, v.name AS vendor_name, b.std AS buyer, c.std AS carrier, c.name AS carrier_name,
       f.std AS ship_from, t.std AS ship_to, CASE WHEN t.std IS NOT NULL THEN r.region END AS ship_to_region,
       CAST(CAST(s.actualTimeOfArrival AS TIMESTAMP) AS DATE) AS arrival_date,
       coalesce(s.transportMode, m.mode) AS transportMode, coalesce(CAST(s.weight AS DOUBLE), w.mean) AS weight, s.weightUnits
FROM shipments s
LEFT JOIN org v ON v.std = upper(trim(s.vendorOrganizationIdentifier))
LEFT JOIN org b ON b.std = upper(trim(s.buyerOrganizationIdentifier))
LEFT JOIN org c ON c.std = upper(trim(s.carrierOrganizationIdentifier))
LEFT JOIN site f ON f.std = upper(trim(s.shipFromLocationIdentifier))
LEFT JOIN site t ON t.std = upper(trim(s.shipToLocationIdentifier))
LEFT JOIN region r ON r.std = upper(trim(s.shipToLocationIdentifier))
LEFT JOIN modes m ON m.shipmentType IS NOT DISTINCT FROM s.shipmentType
LEFT JOIN weights w ON w.shipmentType IS NOT DISTINCT FROM s.shipmentType AND w.weightUnits IS NOT DISTINCT FROM s.weightUnits
