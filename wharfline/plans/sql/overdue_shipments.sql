-- Shipments committed before 2025-07-01 that had not arrived by then, with the order and the parts that wait for them.
SELECT s.shipmentIdentifier, s.carrierOrganizationIdentifier AS carrier, s.buyerOrganizationIdentifier AS buyer,
       CAST(DATE '2025-07-01' - CAST(CAST(s.committedTimeOfArrival AS TIMESTAMP) AS DATE) AS INTEGER) AS days_overdue,
       CAST(coalesce(s.revisedEstimatedTimeOfArrival, s.estimatedTimeOfArrival) AS TIMESTAMP) AS latest_estimate,
       o.totalValue AS order_value, o.orderValueCurrency AS currency,
       (SELECT count(DISTINCT l.partNumber) FROM order_products l WHERE l.orderIdentifier = s.shipmentIdentifier) AS parts
FROM shipments s
LEFT JOIN purchase_orders o ON o.orderIdentifier = s.shipmentIdentifier
WHERE CAST(s.committedTimeOfArrival AS TIMESTAMP) < TIMESTAMP '2025-07-01'
  AND (s.actualTimeOfArrival IS NULL OR CAST(s.actualTimeOfArrival AS TIMESTAMP) >= TIMESTAMP '2025-07-01')
