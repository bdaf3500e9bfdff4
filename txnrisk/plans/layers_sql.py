"""Reference SQL (DuckDB dialect) stating what the layer plans compute.

Used by the tests to check the Spark plans against an independent engine
over the same Parquet feeds, registered as views under the feed names. The
anonymised rows' ids here are plain row numbers: tests compare them only
through columns that do not carry ids.
"""

# Conformed card and wallet rows with silver's imputation.
CONFORMED_KEYED_SQL = """
SELECT trans_num AS transaction_id,
       CAST(strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS "timestamp",
       CASE WHEN amt IS NULL OR isnan(amt) THEN 0.0 ELSE amt END AS amount,
       coalesce(category, 'UNKNOWN') AS transaction_type,
       is_fraud AS fraud_label, 'kaggle_primary' AS source_tag,
       lat, long, merch_lat, merch_long
FROM card_swipes
UNION ALL
SELECT CAST(step AS VARCHAR) || nameOrig,
       TIMESTAMP '2019-01-01 00:00:00' + to_hours(CAST(step AS BIGINT)),
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END,
       coalesce("type", 'UNKNOWN'), isFraud, 'paysim',
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM wallet_txns
"""

ANON_SQL = """
SELECT 'ulb-' || CAST(row_number() OVER () AS VARCHAR) AS transaction_id,
       TIMESTAMP '2019-01-01 00:00:00' + to_seconds(CAST(trunc("Time") AS BIGINT)) AS "timestamp",
       CASE WHEN "Amount" IS NULL OR isnan("Amount") THEN 0.0 ELSE "Amount" END AS amount,
       'CREDIT_CARD' AS transaction_type, "Class" AS fraud_label, 'ulb_benchmark' AS source_tag,
       CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS long,
       CAST(NULL AS DOUBLE) AS merch_lat, CAST(NULL AS DOUBLE) AS merch_long
FROM anon_card_txns
"""

# One row per (transaction_id, timestamp): highest label (NULL lowest), then
# highest amount, then smallest type.
DEDUPED_KEYED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id, "timestamp"
      ORDER BY fraud_label DESC NULLS LAST, amount DESC, transaction_type ASC,
               source_tag, lat, long, merch_lat, merch_long) AS rn
  FROM ({CONFORMED_KEYED_SQL}) c) d
WHERE rn = 1
"""

SILVER_SQL = f"""
SELECT *, CASE WHEN amount > 50000.0 THEN 1 ELSE 0 END AS is_outlier
FROM ({DEDUPED_KEYED_SQL} UNION ALL {ANON_SQL}) u
"""

CARD_SILVER_SQL = f"""
SELECT *, CASE WHEN amount > 50000.0 THEN 1 ELSE 0 END AS is_outlier
FROM ({DEDUPED_KEYED_SQL}) u WHERE source_tag = 'kaggle_primary'
"""


def features_sql(silver_sql: str) -> str:
    """Feature columns over a silver query: calendar, velocity, distance."""
    return f"""
WITH s AS (
  SELECT *, CAST(round(CAST(lat AS DECIMAL(18, 4)), 2) AS DOUBLE) AS lat_grid,
         CAST(round(CAST(long AS DECIMAL(18, 4)), 2) AS DOUBLE) AS long_grid,
         CAST(epoch("timestamp") AS BIGINT) AS t
  FROM ({silver_sql}) x),
v AS (
  SELECT *,
    CASE WHEN t IS NULL
         THEN count(*) OVER (PARTITION BY lat_grid, long_grid, t IS NULL)
         ELSE count(*) OVER (PARTITION BY lat_grid, long_grid, t IS NULL ORDER BY t
                             RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) END AS tx_velocity
  FROM s),
h AS (
  SELECT *, pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
            + cos(radians(lat)) * cos(radians(merch_lat))
              * pow(sin((radians(merch_long) - radians(long)) / 2), 2) AS a
  FROM v)
SELECT transaction_id, "timestamp", amount, transaction_type, fraud_label, source_tag,
       lat, long, merch_lat, merch_long, is_outlier,
       CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek("timestamp") IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(tx_velocity AS BIGINT) AS tx_velocity,
       coalesce(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 0.0)
         AS card_merchant_dist
FROM h
"""


FEATURES_SQL = features_sql(SILVER_SQL)
CARD_FEATURES_SQL = features_sql(CARD_SILVER_SQL)

CONFORM_CARD_GEO_SQL = """
SELECT trans_num AS transaction_id,
       CAST(strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS "timestamp",
       amt AS amount, category AS transaction_type, is_fraud AS fraud_label,
       'kaggle_primary' AS source_tag, lat, long, merch_lat, merch_long
FROM card_swipes
"""

CONFORM_MOBILE_MONEY_SQL = """
SELECT CAST(step AS VARCHAR) || nameOrig AS transaction_id,
       TIMESTAMP '2019-01-01 00:00:00' + to_hours(CAST(step AS BIGINT)) AS "timestamp",
       amount, "type" AS transaction_type, isFraud AS fraud_label, 'paysim' AS source_tag,
       CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS long,
       CAST(NULL AS DOUBLE) AS merch_lat, CAST(NULL AS DOUBLE) AS merch_long
FROM wallet_txns
"""
