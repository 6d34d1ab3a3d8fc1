-- Orders due, shipments out and shipments in per site and month, with totals per region and over all sites.  Only days of orders count.
WITH days AS (
  SELECT DISTINCT CAST(unnest([createdDate, requestedShipDate, requestedDeliveryDate, plannedShipDate, plannedDeliveryDate]) AS DATE) AS d
  FROM purchase_orders
),
handled AS (
  SELECT shipFromLocationIdentifier AS site, CAST(plannedShipDate AS DATE) AS d, 1 AS due, 0 AS sent, 0 AS received FROM purchase_orders
  UNION ALL
  SELECT shipFromLocationIdentifier, CAST(CAST(actualShipDate AS TIMESTAMP) AS DATE), 0, 1, 0 FROM shipments
  UNION ALL
  SELECT shipToLocationIdentifier, coalesce(CAST(CAST(actualTimeOfArrival AS TIMESTAMP) AS DATE), DATE '1970-01-01'), 0, 0, 1 FROM shipments
),
placed AS (
  SELECT h.*, coalesce(nullif(upper(trim(l.geo)), ''), 'UNKNOWN') AS region, strftime(h.d, '%Y-%m') AS month
  FROM handled h JOIN locations l ON l.locationIdentifier = h.site JOIN days USING (d)
)
SELECT CASE WHEN grouping(region) = 1 THEN 'all' WHEN grouping(site) = 1 THEN 'region' ELSE 'site' END AS level,
       region, site AS locationIdentifier, month,
       CAST(sum(due) AS BIGINT) AS orders_due, CAST(sum(sent) AS BIGINT) AS shipments_out, CAST(sum(received) AS BIGINT) AS shipments_in
FROM placed GROUP BY GROUPING SETS ((region, site, month), (region, month), (month))
