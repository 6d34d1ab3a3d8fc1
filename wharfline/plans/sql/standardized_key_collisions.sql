-- Trimmed, upper-cased keys held by two or more rows of one feed.
SELECT 'products' AS table_name, upper(trim(partNumber)) AS standard_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT partNumber) AS BIGINT) AS variants FROM products WHERE partNumber IS NOT NULL GROUP BY upper(trim(partNumber)) HAVING count(*) >= 2
UNION ALL
SELECT 'organizations' AS table_name, upper(trim(organizationIdentifier)) AS standard_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT organizationIdentifier) AS BIGINT) AS variants FROM organizations WHERE organizationIdentifier IS NOT NULL GROUP BY upper(trim(organizationIdentifier)) HAVING count(*) >= 2
UNION ALL
SELECT 'locations' AS table_name, upper(trim(locationIdentifier)) AS standard_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT locationIdentifier) AS BIGINT) AS variants FROM locations WHERE locationIdentifier IS NOT NULL GROUP BY upper(trim(locationIdentifier)) HAVING count(*) >= 2
UNION ALL
SELECT 'purchase_orders' AS table_name, upper(trim(orderIdentifier)) AS standard_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT orderIdentifier) AS BIGINT) AS variants FROM purchase_orders WHERE orderIdentifier IS NOT NULL GROUP BY upper(trim(orderIdentifier)) HAVING count(*) >= 2
UNION ALL
SELECT 'shipments' AS table_name, upper(trim(shipmentIdentifier)) AS standard_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT shipmentIdentifier) AS BIGINT) AS variants FROM shipments WHERE shipmentIdentifier IS NOT NULL GROUP BY upper(trim(shipmentIdentifier)) HAVING count(*) >= 2
