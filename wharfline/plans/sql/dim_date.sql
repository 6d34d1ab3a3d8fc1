-- dim_date: one row per distinct day of the five order timestamps, with calendar parts.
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
)
SELECT dateKey, fullDate, CAST(year(fullDate) AS INTEGER) AS year, CAST(quarter(fullDate) AS INTEGER) AS quarter,
       CAST(month(fullDate) AS INTEGER) AS month, CAST(day(fullDate) AS INTEGER) AS day,
       CAST(dayofweek(fullDate) AS INTEGER) AS dayOfWeek
FROM dim_date
