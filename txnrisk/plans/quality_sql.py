"""Reference SQL (DuckDB dialect) of the data-quality jobs, for the tests."""

from txnrisk.plans.layers_sql import CONFORMED_KEYED_SQL, DEDUPED_KEYED_SQL
from txnrisk.schemas import FEED_SCHEMAS

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, sum(c) AS total_rows, count(*) AS distinct_rows,
       sum(c) - count(*) AS extra_copies, count(*) FILTER (WHERE c > 1) AS repeated_groups,
       max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) g""" for t in FEED_SCHEMAS)


def _profile_column(table: str, col: str, dtype: str) -> str:
    q = f'"{col}"'
    nan = f"count(*) FILTER (WHERE isnan({q}))" if dtype == "double" else "CAST(NULL AS BIGINT)"
    empty = f"count(*) FILTER (WHERE {q} = '')" if dtype == "string" else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {q} IS NULL) AS null_count, {nan} AS nan_count, "
            f"{empty} AS empty_count, count(DISTINCT {q}) AS distinct_count FROM {table}")


FEED_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_column(t, f.name, f.dataType.simpleString())
    for t, schema in FEED_SCHEMAS.items() for f in schema.fields)

QUARANTINE_INVALID_ROWS_SQL = r"""
SELECT 'kaggle_primary' AS source_tag, trans_num AS record_id, 'missing_id' AS reason
  FROM card_swipes WHERE trans_num IS NULL
UNION ALL SELECT 'kaggle_primary', trans_num, 'missing_time' FROM card_swipes
  WHERE trans_date_trans_time IS NULL
UNION ALL SELECT 'kaggle_primary', trans_num, 'missing_amount' FROM card_swipes
  WHERE amt IS NULL OR isnan(amt)
UNION ALL SELECT 'kaggle_primary', trans_num, 'missing_type' FROM card_swipes
  WHERE category IS NULL OR regexp_full_match(category, '\s*')
UNION ALL SELECT 'kaggle_primary', trans_num, 'bad_label' FROM card_swipes
  WHERE is_fraud IS NULL OR is_fraud NOT IN (0, 1)
UNION ALL SELECT 'paysim', CAST(step AS VARCHAR) || nameOrig, 'missing_id' FROM wallet_txns
  WHERE nameOrig IS NULL
UNION ALL SELECT 'paysim', CAST(step AS VARCHAR) || nameOrig, 'missing_amount' FROM wallet_txns
  WHERE amount IS NULL OR isnan(amount)
UNION ALL SELECT 'paysim', CAST(step AS VARCHAR) || nameOrig, 'missing_type' FROM wallet_txns
  WHERE "type" IS NULL OR regexp_full_match("type", '\s*')
UNION ALL SELECT 'paysim', CAST(step AS VARCHAR) || nameOrig, 'bad_label' FROM wallet_txns
  WHERE isFraud IS NULL OR isFraud NOT IN (0, 1)
"""

DEDUPE_CONFLICTS_SQL = f"""
WITH c AS ({CONFORMED_KEYED_SQL}),
g AS (
  SELECT transaction_id, "timestamp", any_value(source_tag) AS source_tag, count(*) AS "rows",
         (SELECT count(*) FROM (SELECT DISTINCT * FROM c c2
            WHERE c2.transaction_id IS NOT DISTINCT FROM c.transaction_id
              AND c2."timestamp" IS NOT DISTINCT FROM c."timestamp")) AS distinct_rows,
         count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS distinct_amounts,
         count(DISTINCT fraud_label) + max(CASE WHEN fraud_label IS NULL THEN 1 ELSE 0 END)
           AS distinct_labels
  FROM c GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT g.transaction_id, g."timestamp", g.source_tag, g."rows", g.distinct_rows,
       CAST(g.distinct_amounts AS BIGINT) AS distinct_amounts,
       CAST(g.distinct_labels AS BIGINT) AS distinct_labels,
       k.amount AS kept_amount, k.fraud_label AS kept_label
FROM g JOIN ({DEDUPED_KEYED_SQL}) k
  ON g.transaction_id IS NOT DISTINCT FROM k.transaction_id
 AND g."timestamp" IS NOT DISTINCT FROM k."timestamp"
"""

BALANCE_MISMATCH_CHECK_SQL = """
SELECT "type", count(*) AS "rows",
  count(*) FILTER (WHERE amount IS NOT NULL AND abs(CASE WHEN "type" = 'CASH_IN'
      THEN oldbalanceOrg + amount - newbalanceOrig
      ELSE oldbalanceOrg - amount - newbalanceOrig END) > 0.01) AS orig_mismatch,
  count(*) FILTER (WHERE amount IS NOT NULL AND starts_with(nameDest, 'C') AND abs(CASE
      WHEN "type" = 'CASH_IN' THEN oldbalanceDest - amount - newbalanceDest
      ELSE oldbalanceDest + amount - newbalanceDest END) > 0.01) AS dest_mismatch
FROM wallet_txns GROUP BY 1
"""
