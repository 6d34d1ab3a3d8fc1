-- Type 2 organization history: initial versions from 2021-01-01, dated changes applied in order.
WITH latest AS (
  SELECT organizationIdentifier, changeDate AS eventDate, orgType, locationIdentifier, name
  FROM (SELECT DISTINCT * FROM organization_changes)
  QUALIFY row_number() OVER (PARTITION BY organizationIdentifier, changeDate ORDER BY receivedAt DESC) = 1
),
events AS (
  SELECT organizationIdentifier, DATE '2021-01-01' AS eventDate, 0 AS kind, orgType, locationIdentifier, name FROM organizations
  UNION ALL
  SELECT organizationIdentifier, eventDate, 1 AS kind, orgType, locationIdentifier, name FROM latest
),
compared AS (
  SELECT *,
         lag(eventDate) OVER w AS prevDate,
         lag(orgType) OVER w AS prevType, lag(locationIdentifier) OVER w AS prevLoc, lag(name) OVER w AS prevName
  FROM events
  WINDOW w AS (PARTITION BY organizationIdentifier ORDER BY eventDate, kind)
),
kept AS (
  SELECT * FROM compared
  WHERE prevDate IS NULL OR orgType IS DISTINCT FROM prevType OR locationIdentifier IS DISTINCT FROM prevLoc
        OR name IS DISTINCT FROM prevName
),
bounded AS (
  SELECT organizationIdentifier, orgType, locationIdentifier, name, eventDate AS effectiveDate,
         lead(eventDate) OVER (PARTITION BY organizationIdentifier ORDER BY eventDate, kind) AS endDate
  FROM kept
),
history AS (
  SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier, effectiveDate) AS BIGINT) AS organizationKey,
         organizationIdentifier, orgType, locationIdentifier, name, effectiveDate, endDate, endDate IS NULL AS isCurrent
  FROM bounded WHERE endDate IS NULL OR endDate > effectiveDate
)
SELECT * FROM history
