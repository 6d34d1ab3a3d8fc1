-- Planned quantity per planning cycle and unit, with the change from the unit's previous cycle.
WITH p AS (SELECT * FROM supply_plans WHERE planningCycle IS NOT NULL),
t AS (SELECT planningCycle, quantityUnits, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM p GROUP BY ALL),
f AS (SELECT planningCycle, min(startDate) AS first_start FROM p GROUP BY planningCycle)
SELECT t.planningCycle, t.quantityUnits, t.total_quantity,
       CAST(t.total_quantity - lag(t.total_quantity) OVER (PARTITION BY t.quantityUnits ORDER BY f.first_start NULLS LAST, t.planningCycle) AS BIGINT) AS change
FROM t JOIN f USING (planningCycle)
ORDER BY f.first_start NULLS LAST, t.planningCycle, t.quantityUnits NULLS LAST
