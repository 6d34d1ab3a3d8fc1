-- Distinct identifiers matched, only left and only right, per feed pair.
SELECT 'order_shipment' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT orderIdentifier AS v FROM purchase_orders WHERE orderIdentifier IS NOT NULL) l FULL JOIN (SELECT DISTINCT shipmentIdentifier AS v FROM shipments WHERE shipmentIdentifier IS NOT NULL) r ON l.v = r.v
UNION ALL
SELECT 'product_plan' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT partNumber AS v FROM products WHERE partNumber IS NOT NULL) l FULL JOIN (SELECT DISTINCT partNumber AS v FROM supply_plans WHERE partNumber IS NOT NULL) r ON l.v = r.v
UNION ALL
SELECT 'product_inventory' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT partNumber AS v FROM products WHERE partNumber IS NOT NULL) l FULL JOIN (SELECT DISTINCT partNumber AS v FROM inventory_positions WHERE partNumber IS NOT NULL) r ON l.v = r.v
UNION ALL
SELECT 'product_order_line' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT partNumber AS v FROM products WHERE partNumber IS NOT NULL) l FULL JOIN (SELECT DISTINCT partNumber AS v FROM order_products WHERE partNumber IS NOT NULL) r ON l.v = r.v
UNION ALL
SELECT 'location_ship_to' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT locationIdentifier AS v FROM locations WHERE locationIdentifier IS NOT NULL) l FULL JOIN (SELECT DISTINCT shipToLocationIdentifier AS v FROM shipments WHERE shipToLocationIdentifier IS NOT NULL) r ON l.v = r.v
UNION ALL
SELECT 'organization_vendor' AS pair, CAST(count(*) FILTER (WHERE r.v IS NULL) AS BIGINT) AS left_only, CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS right_only, CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND r.v IS NOT NULL) AS BIGINT) AS matched FROM (SELECT DISTINCT organizationIdentifier AS v FROM organizations WHERE organizationIdentifier IS NOT NULL) l FULL JOIN (SELECT DISTINCT vendorOrganizationIdentifier AS v FROM shipments WHERE vendorOrganizationIdentifier IS NOT NULL) r ON l.v = r.v
