-- NULL or repeated primary keys of the five keyed feeds.
SELECT 'products' AS table_name, CAST(partNumber AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM products GROUP BY partNumber HAVING partNumber IS NULL OR count(*) > 1
UNION ALL
SELECT 'organizations' AS table_name, CAST(organizationIdentifier AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM organizations GROUP BY organizationIdentifier HAVING organizationIdentifier IS NULL OR count(*) > 1
UNION ALL
SELECT 'locations' AS table_name, CAST(locationIdentifier AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM locations GROUP BY locationIdentifier HAVING locationIdentifier IS NULL OR count(*) > 1
UNION ALL
SELECT 'purchase_orders' AS table_name, CAST(orderIdentifier AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM purchase_orders GROUP BY orderIdentifier HAVING orderIdentifier IS NULL OR count(*) > 1
UNION ALL
SELECT 'shipments' AS table_name, CAST(shipmentIdentifier AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM shipments GROUP BY shipmentIdentifier HAVING shipmentIdentifier IS NULL OR count(*) > 1
