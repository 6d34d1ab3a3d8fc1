-- Non-NULL references that name no parent key exactly, with the rows holding each value.
SELECT 'purchase_orders' AS child_table, 'vendorOrganizationIdentifier' AS child_column, vendorOrganizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders WHERE vendorOrganizationIdentifier IS NOT NULL AND vendorOrganizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY vendorOrganizationIdentifier
UNION ALL
SELECT 'purchase_orders' AS child_table, 'buyerOrganizationIdentifier' AS child_column, buyerOrganizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders WHERE buyerOrganizationIdentifier IS NOT NULL AND buyerOrganizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY buyerOrganizationIdentifier
UNION ALL
SELECT 'shipments' AS child_table, 'vendorOrganizationIdentifier' AS child_column, vendorOrganizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM shipments WHERE vendorOrganizationIdentifier IS NOT NULL AND vendorOrganizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY vendorOrganizationIdentifier
UNION ALL
SELECT 'shipments' AS child_table, 'buyerOrganizationIdentifier' AS child_column, buyerOrganizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM shipments WHERE buyerOrganizationIdentifier IS NOT NULL AND buyerOrganizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY buyerOrganizationIdentifier
UNION ALL
SELECT 'shipments' AS child_table, 'carrierOrganizationIdentifier' AS child_column, carrierOrganizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM shipments WHERE carrierOrganizationIdentifier IS NOT NULL AND carrierOrganizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY carrierOrganizationIdentifier
UNION ALL
SELECT 'organization_changes' AS child_table, 'organizationIdentifier' AS child_column, organizationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM organization_changes WHERE organizationIdentifier IS NOT NULL AND organizationIdentifier NOT IN (SELECT organizationIdentifier FROM organizations WHERE organizationIdentifier IS NOT NULL) GROUP BY organizationIdentifier
UNION ALL
SELECT 'purchase_orders' AS child_table, 'shipFromLocationIdentifier' AS child_column, shipFromLocationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders WHERE shipFromLocationIdentifier IS NOT NULL AND shipFromLocationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY shipFromLocationIdentifier
UNION ALL
SELECT 'purchase_orders' AS child_table, 'shipToLocationIdentifier' AS child_column, shipToLocationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders WHERE shipToLocationIdentifier IS NOT NULL AND shipToLocationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY shipToLocationIdentifier
UNION ALL
SELECT 'shipments' AS child_table, 'shipFromLocationIdentifier' AS child_column, shipFromLocationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM shipments WHERE shipFromLocationIdentifier IS NOT NULL AND shipFromLocationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY shipFromLocationIdentifier
UNION ALL
SELECT 'shipments' AS child_table, 'shipToLocationIdentifier' AS child_column, shipToLocationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM shipments WHERE shipToLocationIdentifier IS NOT NULL AND shipToLocationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY shipToLocationIdentifier
UNION ALL
SELECT 'organizations' AS child_table, 'locationIdentifier' AS child_column, locationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM organizations WHERE locationIdentifier IS NOT NULL AND locationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY locationIdentifier
UNION ALL
SELECT 'inventory_positions' AS child_table, 'locationIdentifier' AS child_column, locationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM inventory_positions WHERE locationIdentifier IS NOT NULL AND locationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY locationIdentifier
UNION ALL
SELECT 'supply_plans' AS child_table, 'locationIdentifier' AS child_column, locationIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM supply_plans WHERE locationIdentifier IS NOT NULL AND locationIdentifier NOT IN (SELECT locationIdentifier FROM locations WHERE locationIdentifier IS NOT NULL) GROUP BY locationIdentifier
UNION ALL
SELECT 'inventory_positions' AS child_table, 'partNumber' AS child_column, partNumber AS value, CAST(count(*) AS BIGINT) AS rows FROM inventory_positions WHERE partNumber IS NOT NULL AND partNumber NOT IN (SELECT partNumber FROM products WHERE partNumber IS NOT NULL) GROUP BY partNumber
UNION ALL
SELECT 'supply_plans' AS child_table, 'partNumber' AS child_column, partNumber AS value, CAST(count(*) AS BIGINT) AS rows FROM supply_plans WHERE partNumber IS NOT NULL AND partNumber NOT IN (SELECT partNumber FROM products WHERE partNumber IS NOT NULL) GROUP BY partNumber
UNION ALL
SELECT 'order_products' AS child_table, 'partNumber' AS child_column, partNumber AS value, CAST(count(*) AS BIGINT) AS rows FROM order_products WHERE partNumber IS NOT NULL AND partNumber NOT IN (SELECT partNumber FROM products WHERE partNumber IS NOT NULL) GROUP BY partNumber
UNION ALL
SELECT 'order_products' AS child_table, 'orderIdentifier' AS child_column, orderIdentifier AS value, CAST(count(*) AS BIGINT) AS rows FROM order_products WHERE orderIdentifier IS NOT NULL AND orderIdentifier NOT IN (SELECT orderIdentifier FROM purchase_orders WHERE orderIdentifier IS NOT NULL) GROUP BY orderIdentifier
