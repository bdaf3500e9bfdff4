"""Reference SQL (DuckDB dialect) of the report jobs, for the tests."""

from txnrisk.plans.layers_sql import FEATURES_SQL, SILVER_SQL


def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(20, 2))) AS DOUBLE)"


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / {den} END"


VOLUME_BY_TYPE_SQL = f"""
SELECT transaction_type, {_money('amount')} AS total_amount
FROM ({FEATURES_SQL}) f WHERE transaction_type IS NOT NULL GROUP BY 1
"""

FRAUD_RATE_BY_TYPE_SQL = f"""
SELECT source_tag, transaction_type, count(*) AS "rows",
       count(*) FILTER (WHERE fraud_label IN (0, 1)) AS labelled_rows,
       count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
       {_rate("count(*) FILTER (WHERE fraud_label = 1)", "count(*) FILTER (WHERE fraud_label IN (0, 1))")}
         AS fraud_rate,
       coalesce({_money("CASE WHEN fraud_label = 1 THEN amount END")}, 0.0) AS fraud_amount
FROM ({SILVER_SQL}) s GROUP BY 1, 2
"""

FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT hour_of_day, day_of_week, count(*) AS "rows",
       count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
       {_rate("count(*) FILTER (WHERE fraud_label = 1)", "count(*) FILTER (WHERE fraud_label IN (0, 1))")}
         AS fraud_rate,
       {_money('amount')} / count(*) AS mean_amount
FROM ({FEATURES_SQL}) f WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

DAILY_VOLUME_BY_SOURCE_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, source_tag, count(*) AS "rows",
       {_money('amount')} AS total_amount,
       count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
       coalesce({_money("CASE WHEN fraud_label = 1 THEN amount END")}, 0.0) AS fraud_amount
FROM ({SILVER_SQL}) s GROUP BY 1, 2
"""

DISTANCE_BAND_FRAUD_RATE_SQL = f"""
SELECT CAST(floor(card_merchant_dist / 25.0) * 25.0 AS DOUBLE) AS band_start_km,
       count(*) AS "rows", count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
       {_rate("count(*) FILTER (WHERE fraud_label = 1)", "count(*) FILTER (WHERE fraud_label IN (0, 1))")}
         AS fraud_rate
FROM ({FEATURES_SQL}) f
WHERE source_tag = 'kaggle_primary' AND lat IS NOT NULL AND long IS NOT NULL
  AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
GROUP BY 1
"""

AMOUNT_BAND_FRAUD_RATE_SQL = f"""
SELECT source_tag, CASE WHEN amount > 0 THEN CAST(floor(log10(amount)) AS INTEGER) END AS magnitude,
       count(*) AS "rows", count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
       {_rate("count(*) FILTER (WHERE fraud_label = 1)", "count(*) FILTER (WHERE fraud_label IN (0, 1))")}
         AS fraud_rate,
       count(*) FILTER (WHERE is_outlier = 1) AS outlier_rows
FROM ({SILVER_SQL}) s GROUP BY 1, 2
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (
  SELECT source_tag, count(*) FILTER (WHERE fraud_label = 0) AS legit_rows,
         count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
         count(*) FILTER (WHERE fraud_label IS NULL OR fraud_label NOT IN (0, 1)) AS other_rows
  FROM ({SILVER_SQL}) s GROUP BY 1)
SELECT source_tag, legit_rows, fraud_rows, other_rows,
       {_rate("fraud_rows", "(fraud_rows + legit_rows)")} AS fraud_share,
       {_rate("5.0 * fraud_rows", "(5 * fraud_rows + legit_rows)")} AS expected_gold_share
FROM c
"""

FEED_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT 'kaggle_primary' AS source_tag, count(*) AS raw_rows FROM card_swipes
  UNION ALL SELECT 'ulb_benchmark', count(*) FROM anon_card_txns
  UNION ALL SELECT 'paysim', count(*) FROM wallet_txns),
s AS (
  SELECT source_tag, count(*) AS silver_rows,
         count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows,
         count(*) FILTER (WHERE fraud_label = 0) AS legit_rows,
         count(*) FILTER (WHERE fraud_label IS NULL OR fraud_label NOT IN (0, 1)) AS unlabelled_rows,
         count(*) FILTER (WHERE is_outlier = 1) AS outlier_rows
  FROM ({SILVER_SQL}) x GROUP BY 1)
SELECT r.source_tag, raw_rows, coalesce(silver_rows, 0) AS silver_rows,
       raw_rows - coalesce(silver_rows, 0) AS removed_rows,
       coalesce(fraud_rows, 0) AS fraud_rows, coalesce(legit_rows, 0) AS legit_rows,
       coalesce(unlabelled_rows, 0) AS unlabelled_rows, coalesce(outlier_rows, 0) AS outlier_rows
FROM r LEFT JOIN s USING (source_tag)
"""

INDEX_TRANSACTION_TYPES_SQL = f"""
WITH c AS (SELECT transaction_type, count(*) AS "rows" FROM ({FEATURES_SQL}) f
           WHERE transaction_type IS NOT NULL GROUP BY 1)
SELECT transaction_type, "rows",
       CAST(row_number() OVER (ORDER BY "rows" DESC, transaction_type) - 1 AS DOUBLE) AS type_index
FROM c
UNION ALL
SELECT NULL, 0, CAST((SELECT count(*) FROM c) AS DOUBLE)
"""
