-- Three-row rolling mean of order quantity for carrier CARR-001 by shipment creation day.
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
rows_ AS (
  SELECT c.organizationKey AS carrierOrgKey, s.shipmentIdentifier, d.fullDate, o.quantity
  FROM shipments s
  JOIN dim_organization c ON s.carrierOrganizationIdentifier = c.organizationIdentifier
  JOIN purchase_orders o ON o.orderIdentifier = s.shipmentIdentifier
  JOIN dim_date d ON CAST(CAST(s.dateCreated AS TIMESTAMP) AS DATE) = d.fullDate
  WHERE s.carrierOrganizationIdentifier = 'CARR-001'
)
SELECT carrierOrgKey, shipmentIdentifier, fullDate, quantity,
       AVG(quantity) OVER (PARTITION BY carrierOrgKey ORDER BY fullDate, shipmentIdentifier
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg_quantity
FROM rows_
