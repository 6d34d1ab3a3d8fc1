-- Per reference column: values, exact matches and matches after trimming and upper-casing both sides.
SELECT 'purchase_orders' AS child_table, 'vendorOrganizationIdentifier' AS child_column, CAST(count(vendorOrganizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE vendorOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(vendorOrganizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS child_table, 'buyerOrganizationIdentifier' AS child_column, CAST(count(buyerOrganizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE buyerOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(buyerOrganizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM purchase_orders
UNION ALL
SELECT 'shipments' AS child_table, 'vendorOrganizationIdentifier' AS child_column, CAST(count(vendorOrganizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE vendorOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(vendorOrganizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM shipments
UNION ALL
SELECT 'shipments' AS child_table, 'buyerOrganizationIdentifier' AS child_column, CAST(count(buyerOrganizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE buyerOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(buyerOrganizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM shipments
UNION ALL
SELECT 'shipments' AS child_table, 'carrierOrganizationIdentifier' AS child_column, CAST(count(carrierOrganizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE carrierOrganizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(carrierOrganizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM shipments
UNION ALL
SELECT 'organization_changes' AS child_table, 'organizationIdentifier' AS child_column, CAST(count(organizationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE organizationIdentifier IN (SELECT organizationIdentifier FROM organizations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(organizationIdentifier)) IN (SELECT upper(trim(organizationIdentifier)) FROM organizations WHERE organizationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM organization_changes
UNION ALL
SELECT 'purchase_orders' AS child_table, 'shipFromLocationIdentifier' AS child_column, CAST(count(shipFromLocationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE shipFromLocationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(shipFromLocationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS child_table, 'shipToLocationIdentifier' AS child_column, CAST(count(shipToLocationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE shipToLocationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(shipToLocationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM purchase_orders
UNION ALL
SELECT 'shipments' AS child_table, 'shipFromLocationIdentifier' AS child_column, CAST(count(shipFromLocationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE shipFromLocationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(shipFromLocationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM shipments
UNION ALL
SELECT 'shipments' AS child_table, 'shipToLocationIdentifier' AS child_column, CAST(count(shipToLocationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE shipToLocationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(shipToLocationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM shipments
UNION ALL
SELECT 'organizations' AS child_table, 'locationIdentifier' AS child_column, CAST(count(locationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE locationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(locationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM organizations
UNION ALL
SELECT 'inventory_positions' AS child_table, 'locationIdentifier' AS child_column, CAST(count(locationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE locationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(locationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM inventory_positions
UNION ALL
SELECT 'supply_plans' AS child_table, 'locationIdentifier' AS child_column, CAST(count(locationIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE locationIdentifier IN (SELECT locationIdentifier FROM locations)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(locationIdentifier)) IN (SELECT upper(trim(locationIdentifier)) FROM locations WHERE locationIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM supply_plans
UNION ALL
SELECT 'inventory_positions' AS child_table, 'partNumber' AS child_column, CAST(count(partNumber) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE partNumber IN (SELECT partNumber FROM products)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(partNumber)) IN (SELECT upper(trim(partNumber)) FROM products WHERE partNumber IS NOT NULL)) AS BIGINT) AS matched_standardized FROM inventory_positions
UNION ALL
SELECT 'supply_plans' AS child_table, 'partNumber' AS child_column, CAST(count(partNumber) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE partNumber IN (SELECT partNumber FROM products)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(partNumber)) IN (SELECT upper(trim(partNumber)) FROM products WHERE partNumber IS NOT NULL)) AS BIGINT) AS matched_standardized FROM supply_plans
UNION ALL
SELECT 'order_products' AS child_table, 'partNumber' AS child_column, CAST(count(partNumber) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE partNumber IN (SELECT partNumber FROM products)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(partNumber)) IN (SELECT upper(trim(partNumber)) FROM products WHERE partNumber IS NOT NULL)) AS BIGINT) AS matched_standardized FROM order_products
UNION ALL
SELECT 'order_products' AS child_table, 'orderIdentifier' AS child_column, CAST(count(orderIdentifier) AS BIGINT) AS rows_with_value, CAST(count(*) FILTER (WHERE orderIdentifier IN (SELECT orderIdentifier FROM purchase_orders)) AS BIGINT) AS matched_exact, CAST(count(*) FILTER (WHERE upper(trim(orderIdentifier)) IN (SELECT upper(trim(orderIdentifier)) FROM purchase_orders WHERE orderIdentifier IS NOT NULL)) AS BIGINT) AS matched_standardized FROM order_products
