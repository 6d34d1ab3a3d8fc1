-- Stock rows with exact repeats removed.
SELECT DISTINCT * FROM inventory_positions
