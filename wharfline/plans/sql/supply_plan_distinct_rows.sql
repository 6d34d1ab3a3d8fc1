-- Supply plan rows with exact repeats removed.
SELECT DISTINCT * FROM supply_plans
