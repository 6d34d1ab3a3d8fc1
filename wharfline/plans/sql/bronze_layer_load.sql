-- Rows stored per bronze feed.
SELECT 'products' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'organizations' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM organizations
UNION ALL
SELECT 'locations' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM locations
UNION ALL
SELECT 'inventory_positions' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM inventory_positions
UNION ALL
SELECT 'supply_plans' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM supply_plans
UNION ALL
SELECT 'purchase_orders' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL
SELECT 'shipments' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM shipments
