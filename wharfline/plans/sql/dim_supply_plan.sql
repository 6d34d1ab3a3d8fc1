-- dim_supply_plan: every plan row numbered, with product, location and order-day keys.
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
dim_product AS (SELECT CAST(row_number() OVER (ORDER BY partNumber) AS BIGINT) AS productKey, partNumber FROM products),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY locationIdentifier) AS BIGINT) AS locationKey, locationIdentifier, locationName FROM locations),
plans AS (
  SELECT partNumber AS product_partNumber, locationIdentifier AS location_locationIdentifier, startDate,
         duration, planParentType, planType, quantity, quantityUnits, source, sourceLink
  FROM supply_plans
),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY product_partNumber ASC NULLS LAST, location_locationIdentifier ASC NULLS LAST, startDate ASC NULLS LAST, duration ASC NULLS LAST, planParentType ASC NULLS LAST, planType ASC NULLS LAST, quantity ASC NULLS LAST, quantityUnits ASC NULLS LAST, source ASC NULLS LAST, sourceLink ASC NULLS LAST) AS BIGINT) AS supplyPlanKey, * FROM plans
)
SELECT n.supplyPlanKey, p.productKey, l.locationKey, d.dateKey AS startDateKey, n.duration, n.planParentType,
       n.planType, n.quantity, n.quantityUnits, n.source, n.sourceLink
FROM numbered n
LEFT JOIN dim_product p ON n.product_partNumber = p.partNumber
LEFT JOIN dim_location l ON n.location_locationIdentifier = l.locationIdentifier
LEFT JOIN dim_date d ON n.startDate = d.fullDate
