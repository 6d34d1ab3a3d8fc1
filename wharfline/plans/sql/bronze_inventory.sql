-- The inventory_positions feed as stored in bronze: every row and column unchanged.
SELECT * FROM inventory_positions
