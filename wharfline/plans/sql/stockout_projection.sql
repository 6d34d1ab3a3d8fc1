-- Parts whose projected balance ends a day below zero: for each day on which anything moves, all moves up to it.
WITH opening AS (
  SELECT partNumber, locationIdentifier, quantityUnits, sum(coalesce(quantity, 0)) AS q
  FROM (SELECT DISTINCT * FROM inventory_positions) WHERE inventoryType = 'ON_HAND' GROUP BY ALL
),
moves AS (
  SELECT partNumber, locationIdentifier, quantityUnits, startDate AS d,
         CASE planParentType WHEN 'SUPPLY' THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END AS q
  FROM (SELECT DISTINCT * FROM supply_plans) WHERE planParentType IN ('SUPPLY', 'DEMAND') AND startDate >= DATE '2025-07-01'
  UNION ALL
  SELECT partNumber, locationIdentifier, quantityUnits, DATE '2025-07-01', q FROM opening
),
days AS (SELECT DISTINCT partNumber, locationIdentifier, quantityUnits, d FROM moves),
balances AS (
  SELECT days.*, sum(m.q) AS balance
  FROM days JOIN moves m ON m.partNumber IS NOT DISTINCT FROM days.partNumber
    AND m.locationIdentifier IS NOT DISTINCT FROM days.locationIdentifier
    AND m.quantityUnits IS NOT DISTINCT FROM days.quantityUnits AND m.d <= days.d
  GROUP BY ALL
),
short AS (
  SELECT partNumber, locationIdentifier, quantityUnits, min(d) AS first_short_date, arg_min(-balance, d) AS short_quantity,
         min(balance) AS lowest_balance
  FROM balances WHERE balance < 0 GROUP BY ALL
)
SELECT s.partNumber, s.locationIdentifier, s.quantityUnits, CAST(coalesce(o.q, 0) AS BIGINT) AS opening_quantity,
       first_short_date, CAST(short_quantity AS BIGINT) AS short_quantity, CAST(lowest_balance AS BIGINT) AS lowest_balance
FROM short s LEFT JOIN opening o ON o.partNumber IS NOT DISTINCT FROM s.partNumber
  AND o.locationIdentifier IS NOT DISTINCT FROM s.locationIdentifier AND o.quantityUnits IS NOT DISTINCT FROM s.quantityUnits
