-- Shipments whose order quantity is strictly above the mean order quantity of their type.
WITH pairs AS (
  SELECT s.shipmentIdentifier, s.shipmentType, o.quantity, o.quantityUnits
  FROM shipments s JOIN purchase_orders o ON o.orderIdentifier = s.shipmentIdentifier
),
stats AS (
  SELECT shipmentType, SUM(quantity) AS total, COUNT(quantity) AS n FROM pairs
  WHERE shipmentType IS NOT NULL GROUP BY shipmentType
)
SELECT p.shipmentIdentifier, p.shipmentType, p.quantity, p.quantityUnits
FROM pairs p JOIN stats t ON p.shipmentType = t.shipmentType
WHERE CAST(p.quantity AS HUGEINT) * t.n > t.total
