-- One row per manifest entry, with the part's product key (parts numbered in order).
WITH e AS (
  SELECT shipmentIdentifier,
         list_filter(list_transform(string_split(manifest, ';'), lambda x: trim(x, E' \t\n\x0b\x0c\r ')), lambda x: x <> '') AS entries
  FROM shipments
),
l AS (SELECT shipmentIdentifier, unnest(entries) AS entry, generate_subscripts(entries, 1) AS lineNumber FROM e),
s AS (
  SELECT shipmentIdentifier, lineNumber, regexp_full_match(entry, '\S+ x[0-9]+') AS listed, entry FROM l
),
r AS (
  SELECT shipmentIdentifier, CAST(lineNumber AS INT) AS lineNumber, CASE WHEN listed THEN split_part(entry, ' x', 1) ELSE entry END AS partNumber,
         CASE WHEN listed THEN TRY_CAST(split_part(entry, ' x', 2) AS BIGINT) END AS quantity
  FROM s
)
SELECT r.*, p.productKey FROM r LEFT JOIN (SELECT partNumber, row_number() OVER (ORDER BY partNumber) AS productKey FROM products) p USING (partNumber)
