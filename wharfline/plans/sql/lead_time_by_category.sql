-- Mean days from order creation to arrival per standardized product category.
WITH lead AS (
  SELECT o.orderIdentifier, CAST(CAST(s.actualTimeOfArrival AS TIMESTAMP) AS DATE) - CAST(o.createdDate AS DATE) AS lead_days
  FROM purchase_orders o JOIN shipments s ON s.shipmentIdentifier = o.orderIdentifier
  WHERE o.createdDate IS NOT NULL AND s.actualTimeOfArrival IS NOT NULL
),
cats AS (
  SELECT DISTINCT l.orderIdentifier, COALESCE(upper(NULLIF(trim(p.categoryCode), '')), 'UNKNOWN') AS categoryCode
  FROM order_products l JOIN products p ON l.partNumber = p.partNumber
)
SELECT c.categoryCode, CAST(count(*) AS BIGINT) AS orders, avg(lead.lead_days) AS avg_lead_days
FROM cats c JOIN lead USING (orderIdentifier) GROUP BY c.categoryCode
