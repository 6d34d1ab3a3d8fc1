-- Per standardized vendor: order/shipment pairs, late departures and mean slip in days.
WITH p AS (
  SELECT upper(trim(o.vendorOrganizationIdentifier)) AS vendor,
         CAST(CAST(s.actualShipDate AS TIMESTAMP) AS DATE) - CAST(o.plannedShipDate AS DATE) AS slip
  FROM purchase_orders o JOIN shipments s ON s.shipmentIdentifier = o.orderIdentifier
  WHERE o.plannedShipDate IS NOT NULL AND s.actualShipDate IS NOT NULL
)
SELECT vendor, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE slip > 0) AS BIGINT) AS late,
       avg(slip) AS avg_slip_days
FROM p GROUP BY vendor
