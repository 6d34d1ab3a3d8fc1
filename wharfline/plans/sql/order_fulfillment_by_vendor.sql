-- Per standardized vendor: orders, ordered and shipped quantity and fill rate.
SELECT upper(trim(vendorOrganizationIdentifier)) AS vendor, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS ordered_quantity, CAST(sum(COALESCE(totalShippedQuantity, 0)) AS BIGINT) AS shipped_quantity,
       CASE WHEN sum(quantity) <> 0 THEN sum(COALESCE(totalShippedQuantity, 0)) / sum(quantity) END AS fill_rate
FROM purchase_orders GROUP BY 1
