-- Rows per silver table (one per feed row).
SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'organization' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM organizations
UNION ALL
SELECT 'location' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM locations
UNION ALL
SELECT 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inventory_positions
UNION ALL
SELECT 'supply_plan' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supply_plans
UNION ALL
SELECT 'order' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL
SELECT 'shipment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shipments
