-- fact_order: silver orders numbered, with organization, location and order-day keys.
WITH order_days AS (
  SELECT DISTINCT d AS fullDate FROM (
    SELECT CAST(createdDate AS DATE) AS d FROM purchase_orders
    UNION ALL SELECT CAST(requestedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(requestedDeliveryDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedShipDate AS DATE) FROM purchase_orders
    UNION ALL SELECT CAST(plannedDeliveryDate AS DATE) FROM purchase_orders
  ) WHERE d IS NOT NULL
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY fullDate) AS BIGINT) AS dateKey, fullDate FROM order_days
),
dim_organization AS (SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier) AS BIGINT) AS organizationKey, organizationIdentifier, name FROM organizations),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier, locationName FROM locations),
o AS (
  SELECT orderIdentifier, orderType, vendorOrganizationIdentifier, buyerOrganizationIdentifier,
         shipFromLocationIdentifier,
         CASE WHEN shipToLocationIdentifier = 'LT-1' THEN 'London Track 1'
              WHEN shipToLocationIdentifier = 'LT-2' THEN 'London Track 2'
              ELSE 'Unknown' END AS shipToLocationIdentifier,
         createdDate, requestedShipDate, requestedDeliveryDate, plannedShipDate, plannedDeliveryDate,
         quantity, quantityUnits, totalValue, orderValueCurrency, lineCount,
         COALESCE(totalShippedQuantity, 0) AS totalShippedQuantity, sourceLink
  FROM purchase_orders
),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY orderIdentifier) AS BIGINT) AS orderKey, * FROM o)
SELECT n.orderKey, n.orderIdentifier, n.orderType,
       v.organizationKey AS vendorOrgKey, b.organizationKey AS buyerOrgKey,
       lf.locationKey AS shipFromLocKey, lt.locationKey AS shipToLocKey,
       d1.dateKey AS createdDateKey, d2.dateKey AS requestedShipDateKey, d3.dateKey AS requestedDeliveryDateKey,
       d4.dateKey AS plannedShipDateKey, d5.dateKey AS plannedDeliveryDateKey,
       n.quantity, n.quantityUnits, n.totalValue, n.orderValueCurrency, n.lineCount, n.totalShippedQuantity
FROM numbered n
LEFT JOIN dim_organization v ON n.vendorOrganizationIdentifier = v.organizationIdentifier
LEFT JOIN dim_organization b ON n.buyerOrganizationIdentifier = b.organizationIdentifier
LEFT JOIN dim_location lf ON n.shipFromLocationIdentifier = lf.locationIdentifier
LEFT JOIN dim_location lt ON n.shipToLocationIdentifier = lt.locationIdentifier
LEFT JOIN dim_date d1 ON CAST(n.createdDate AS DATE) = d1.fullDate
LEFT JOIN dim_date d2 ON CAST(n.requestedShipDate AS DATE) = d2.fullDate
LEFT JOIN dim_date d3 ON CAST(n.requestedDeliveryDate AS DATE) = d3.fullDate
LEFT JOIN dim_date d4 ON CAST(n.plannedShipDate AS DATE) = d4.fullDate
LEFT JOIN dim_date d5 ON CAST(n.plannedDeliveryDate AS DATE) = d5.fullDate
