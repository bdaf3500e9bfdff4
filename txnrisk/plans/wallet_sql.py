"""Reference SQL (DuckDB dialect) of the wallet jobs, for the tests."""

HOT_DESTINATION_SHARE_SQL = """
WITH d AS (
  SELECT nameDest, count(*) AS "rows",
         coalesce(CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE), 0.0) AS total_amount,
         count(DISTINCT nameOrig) AS originators
  FROM wallet_txns GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, nameDest) AS INTEGER) AS rank, nameDest,
       "rows", "rows" / CAST((SELECT count(*) FROM wallet_txns) AS DOUBLE) AS share,
       total_amount, originators
FROM d ORDER BY "rows" DESC, nameDest LIMIT 10
"""

DEST_FAN_IN_SQL = """
SELECT nameDest, CAST((step - 1) // 24 AS INTEGER) AS day, count(DISTINCT nameOrig) AS originators,
       count(*) AS "rows", CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_rows
FROM (SELECT DISTINCT * FROM wallet_txns) w
WHERE starts_with(nameDest, 'C') AND nameOrig IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT nameOrig) >= 2
"""

TRANSFER_CASHOUT_CHAINS_SQL = """
WITH w AS (SELECT DISTINCT * FROM wallet_txns WHERE amount IS NOT NULL)
SELECT t.nameOrig AS victim, t.nameDest AS mule, t.step AS transfer_step, c.step AS cashout_step,
       t.amount AS amount, (t.isFraud = 1 AND c.isFraud = 1) AS both_fraud
FROM w t JOIN w c
  ON c.nameOrig = t.nameDest AND c.amount = t.amount AND c.step IN (t.step, t.step + 1)
WHERE t."type" = 'TRANSFER' AND c."type" = 'CASH_OUT'
"""

ORIGINATOR_STEP_VELOCITY_SQL = """
WITH p AS (
  SELECT nameOrig, step, count(*) AS n, sum(CAST(amount AS DECIMAL(20, 2))) AS amt,
         count(*) FILTER (WHERE "type" = 'TRANSFER') AS tr
  FROM (SELECT DISTINCT * FROM wallet_txns) w WHERE nameOrig IS NOT NULL GROUP BY 1, 2)
SELECT nameOrig, step, n AS tx_in_step,
  CAST(sum(n) OVER w AS BIGINT) AS tx_24h,
  coalesce(CAST(sum(amt) OVER w AS DOUBLE), 0.0) AS amount_24h,
  CAST(sum(tr) OVER w AS BIGINT) AS transfers_24h
FROM p
WINDOW w AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

# Reachability by recursion, then the smallest reachable account per account.
TRANSFER_RING_COMPONENTS_SQL = """
WITH RECURSIVE
rows_ AS (SELECT nameOrig, nameDest, isFraud FROM wallet_txns
          WHERE "type" IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
e AS (SELECT nameOrig AS u, nameDest AS v FROM rows_ UNION SELECT nameDest, nameOrig FROM rows_),
reach(node, other) AS (
  SELECT DISTINCT u, u FROM e
  UNION
  SELECT r.node, e.v FROM reach r JOIN e ON e.u = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY 1),
sizes AS (SELECT component, count(*) AS component_size FROM comp GROUP BY 1),
fraud AS (SELECT c.component, count(*) AS fraud_edges FROM rows_ r
          JOIN comp c ON c.node = r.nameOrig WHERE r.isFraud = 1 GROUP BY 1)
SELECT c.node AS account, c.component, s.component_size, coalesce(f.fraud_edges, 0) AS fraud_edges
FROM comp c JOIN sizes s USING (component) LEFT JOIN fraud f USING (component)
"""

TRACE_STOLEN_FUNDS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT * FROM wallet_txns
  WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL),
r AS (SELECT nameDest AS account, step FROM m WHERE isFraud = 1
  UNION SELECT m.nameDest, m.step FROM r JOIN m ON m.nameOrig = r.account AND m.step >= r.step)
SELECT nameDest AS account, CAST(min(step) AS INTEGER) AS first_step, count(*) AS tainted_moves,
       CAST(sum(CAST(coalesce(amount, 0) AS DECIMAL(28, 2))) AS DOUBLE) AS tainted_amount
FROM m LEFT JOIN (SELECT account, min(step) AS first FROM r GROUP BY 1) f ON m.nameOrig = f.account
WHERE isFraud = 1 OR step >= first GROUP BY 1
"""
