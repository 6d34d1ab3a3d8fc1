-- Rows per published table of the three layers.
SELECT 'bronze' AS layer, 'product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'bronze' AS layer, 'organization' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM organizations
UNION ALL
SELECT 'bronze' AS layer, 'location' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM locations
UNION ALL
SELECT 'bronze' AS layer, 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inventory_positions
UNION ALL
SELECT 'bronze' AS layer, 'supply_plan' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supply_plans
UNION ALL
SELECT 'bronze' AS layer, 'order' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL
SELECT 'bronze' AS layer, 'shipment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shipments
UNION ALL
SELECT 'silver' AS layer, 'product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'silver' AS layer, 'organization' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM organizations
UNION ALL
SELECT 'silver' AS layer, 'location' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM locations
UNION ALL
SELECT 'silver' AS layer, 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inventory_positions
UNION ALL
SELECT 'silver' AS layer, 'supply_plan' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supply_plans
UNION ALL
SELECT 'silver' AS layer, 'order' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL
SELECT 'silver' AS layer, 'shipment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shipments
UNION ALL
SELECT 'gold', 'dim_product', CAST(count(*) AS BIGINT) FROM products
UNION ALL
SELECT 'gold', 'dim_organization', CAST(count(*) AS BIGINT) FROM organizations
UNION ALL
SELECT 'gold', 'dim_location', CAST(count(*) AS BIGINT) FROM locations
UNION ALL
SELECT 'gold', 'dim_date', CAST(count(DISTINCT d) AS BIGINT) FROM (SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(requestedShipDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(plannedShipDate AS DATE) AS d FROM purchase_orders UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) AS d FROM purchase_orders)
UNION ALL
SELECT 'gold', 'dim_supply_plan', CAST(count(*) AS BIGINT) FROM supply_plans
UNION ALL
SELECT 'gold', 'dim_shipment', CAST(count(*) AS BIGINT) FROM shipments
UNION ALL
SELECT 'gold', 'fact_order', CAST(count(*) AS BIGINT) FROM purchase_orders
UNION ALL
SELECT 'gold', 'fact_inventory', CAST(count(*) AS BIGINT) FROM inventory_positions
