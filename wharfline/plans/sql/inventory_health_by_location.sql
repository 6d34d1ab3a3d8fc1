-- Per location over distinct stock rows: below reorder, low cover, excess and negative counts.
SELECT locationIdentifier, CAST(count(*) AS BIGINT) AS positions,
       CAST(count(*) FILTER (WHERE quantity < reorderLevel) AS BIGINT) AS below_reorder,
       CAST(count(*) FILTER (WHERE daysOfSupply < daysOfSupplyLowerThreshold) AS BIGINT) AS low_cover,
       CAST(count(*) FILTER (WHERE quantity > quantityUpperThreshold) AS BIGINT) AS excess,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative
FROM (SELECT DISTINCT * FROM inventory_positions) GROUP BY locationIdentifier
