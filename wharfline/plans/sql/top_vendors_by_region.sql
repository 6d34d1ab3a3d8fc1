-- The five vendor names with most shipments in region 'Europe', with matched order quantity.
WITH dim_organization AS (SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier) AS BIGINT) AS organizationKey, organizationIdentifier, name FROM organizations),
s AS (
  SELECT shipmentIdentifier, vendorOrganizationIdentifier, COALESCE(currentRegion, 'Unknown') AS currentRegion FROM shipments
)
SELECT o.name AS vendor_name, CAST(COUNT(*) AS BIGINT) AS shipment_count, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM s
JOIN dim_organization o ON s.vendorOrganizationIdentifier = o.organizationIdentifier
LEFT JOIN purchase_orders f ON f.orderIdentifier = s.shipmentIdentifier
WHERE s.currentRegion = 'Europe'
GROUP BY o.name
ORDER BY shipment_count DESC, vendor_name ASC NULLS LAST
LIMIT 5
