"""Reference SQL (DuckDB dialect) of the card jobs, for the tests."""

# One row per trans_num: highest is_fraud (NULL lowest), then highest amount
# with NULL and NaN read as 0.0, then the other columns ascending.
SWIPES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT trans_num, trans_date_trans_time, cc_num, merchant, category,
         CASE WHEN amt IS NULL OR isnan(amt) THEN 0.0 ELSE amt END AS amt,
         gender, city, state, zip, lat, long, city_pop, unix_time, merch_lat, merch_long, is_fraud,
         row_number() OVER (PARTITION BY trans_num ORDER BY is_fraud DESC NULLS LAST,
           CASE WHEN amt IS NULL OR isnan(amt) THEN 0.0 ELSE amt END DESC,
           trans_date_trans_time NULLS LAST, cc_num NULLS LAST, merchant NULLS LAST,
           category NULLS LAST, gender NULLS LAST, city NULLS LAST, state NULLS LAST,
           zip NULLS LAST, lat NULLS LAST, long NULLS LAST, city_pop NULLS LAST,
           unix_time NULLS LAST, merch_lat NULLS LAST, merch_long NULLS LAST) AS rn
  FROM card_swipes) s WHERE rn = 1
"""

_MONEY = "CAST(sum(CAST(amt AS DECIMAL(20, 2))) AS DOUBLE)"

CARD_SPEND_PROFILE_SQL = f"""
SELECT cc_num, count(*) AS swipes, {_MONEY} AS total_amt, {_MONEY} / count(*) AS mean_amt,
       max(amt) AS max_amt, stddev_samp(amt) AS stddev_amt,
       CAST(to_timestamp(min(unix_time)) AS TIMESTAMP) AS first_swipe,
       CAST(to_timestamp(max(unix_time)) AS TIMESTAMP) AS last_swipe,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_swipes,
       count(DISTINCT merchant) AS distinct_merchants
FROM ({SWIPES_SQL}) s GROUP BY 1
"""

CARD_VELOCITY_HOURLY_SQL = f"""
SELECT trans_num, cc_num, unix_time, count(*) OVER w AS card_tx_1h,
       CAST(sum(CAST(amt AS DECIMAL(20, 2))) OVER w AS DOUBLE) AS card_amt_1h
FROM ({SWIPES_SQL}) s
WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
"""

ROLLING_DAY_CARD_SPEND_SQL = f"""
SELECT trans_num, cc_num, card_tx_24h, card_amt_24h,
       CASE WHEN card_amt_24h <> 0 THEN amt / card_amt_24h END AS amt_share
FROM (
  SELECT trans_num, cc_num, amt, count(*) OVER w AS card_tx_24h,
         CAST(sum(CAST(amt AS DECIMAL(20, 2))) OVER w AS DOUBLE) AS card_amt_24h
  FROM ({SWIPES_SQL}) s
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time
               RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)) x
"""

CARD_AMOUNT_ZSCORE_SQL = f"""
SELECT trans_num, cc_num, amt, prior_swipes,
       CASE WHEN prior_swipes > 0 THEN prior_total / prior_swipes END AS prior_mean,
       CASE WHEN prior_swipes >= 2 AND sd > 0 THEN (amt - prior_total / prior_swipes) / sd END
         AS amt_zscore
FROM (
  SELECT trans_num, cc_num, amt, count(*) OVER w AS prior_swipes,
         CAST(sum(CAST(amt AS DECIMAL(20, 2))) OVER w AS DOUBLE) AS prior_total,
         stddev_samp(amt) OVER w AS sd
  FROM ({SWIPES_SQL}) s
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time, trans_num
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) x
"""

FIRST_MERCHANT_VISIT_SQL = f"""
SELECT trans_num, cc_num, merchant, prior_visits,
       CASE WHEN prior_visits = 0 THEN 1 ELSE 0 END AS is_first_visit
FROM (
  SELECT trans_num, cc_num, merchant,
         count(*) OVER (PARTITION BY cc_num, merchant ORDER BY unix_time, trans_num
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_visits
  FROM ({SWIPES_SQL}) s) x
"""

TIME_SINCE_LAST_SWIPE_SQL = f"""
SELECT trans_num, cc_num, prev_trans_num, unix_time - prev_time AS seconds_since_prev,
       CASE WHEN prev_trans_num IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(
         pow(sin((radians(merch_lat) - radians(plat)) / 2), 2)
         + cos(radians(plat)) * cos(radians(merch_lat))
           * pow(sin((radians(merch_long) - radians(plon)) / 2), 2))) END AS merchant_hop_km
FROM (
  SELECT trans_num, cc_num, unix_time, merch_lat, merch_long,
         lag(trans_num) OVER w AS prev_trans_num, lag(unix_time) OVER w AS prev_time,
         lag(merch_lat) OVER w AS plat, lag(merch_long) OVER w AS plon
  FROM ({SWIPES_SQL}) s
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time, trans_num)) x
"""

COMPROMISED_CARD_WINDOWS_SQL = f"""
WITH s AS ({SWIPES_SQL}),
f AS (SELECT cc_num, min(unix_time) AS f0, max(unix_time) AS f1, count(*) AS fraud_swipes,
             {_MONEY} AS fraud_amt
      FROM s WHERE is_fraud = 1 GROUP BY 1)
SELECT f.cc_num, CAST(to_timestamp(f0) AS TIMESTAMP) AS first_fraud,
       CAST(to_timestamp(f1) AS TIMESTAMP) AS last_fraud, fraud_swipes, fraud_amt,
       (SELECT count(*) FROM s WHERE s.cc_num = f.cc_num AND s.is_fraud = 0
          AND s.unix_time BETWEEN f0 AND f1) AS legit_inside
FROM f
"""

MERCHANT_FRAUD_RANKING_SQL = f"""
WITH m AS (
  SELECT merchant, count(*) AS swipes, count(*) FILTER (WHERE is_fraud = 1) AS fraud_swipes,
         coalesce(CAST(sum(CAST(amt AS DECIMAL(20, 2))) FILTER (WHERE is_fraud = 1) AS DOUBLE), 0.0)
           AS fraud_amt,
         count(*) FILTER (WHERE is_fraud IN (0, 1)) AS lab
  FROM ({SWIPES_SQL}) s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fraud_swipes DESC, fraud_amt DESC, merchant) AS INTEGER)
         AS rank, merchant, swipes, fraud_swipes, fraud_amt,
       CASE WHEN lab > 0 THEN CAST(fraud_swipes AS DOUBLE) / lab END AS fraud_rate
FROM m ORDER BY fraud_swipes DESC, fraud_amt DESC, merchant LIMIT 20
"""

IMPOSSIBLE_TRAVEL_SWIPES_SQL = f"""
SELECT trans_num, cc_num, prev_trans_num, seconds_since_prev, merchant_hop_km,
       CASE WHEN seconds_since_prev > 0 THEN merchant_hop_km / (seconds_since_prev / 3600.0) END
         AS speed_kmh
FROM ({TIME_SINCE_LAST_SWIPE_SQL}) x
WHERE prev_trans_num IS NOT NULL
  AND ((seconds_since_prev > 0 AND merchant_hop_km / (seconds_since_prev / 3600.0) > 800.0)
       OR (seconds_since_prev = 0 AND merchant_hop_km > 0))
"""

MERCHANT_CATEGORY_MIX_SQL = f"""
WITH p AS (
  SELECT merchant, CAST(date_trunc('month', to_timestamp(unix_time)) AS DATE) AS month, category,
         count(*) AS swipes
  FROM ({SWIPES_SQL}) s GROUP BY 1, 2, 3)
SELECT merchant, month, category, swipes,
       swipes / CAST(sum(swipes) OVER (PARTITION BY merchant, month) AS DOUBLE) AS share
FROM p
"""

COMMON_PURCHASE_POINTS_SQL = """
WITH first_fraud AS (
    SELECT cc_num, MIN(unix_time) AS since FROM card_swipes WHERE is_fraud = 1 GROUP BY cc_num
), counts AS (
    SELECT merchant,
           COUNT(DISTINCT s.cc_num) FILTER (unix_time < since) AS compromised_cards,
           COUNT(DISTINCT s.cc_num) FILTER (since IS NULL) AS clean_cards
    FROM card_swipes s LEFT JOIN first_fraud f ON s.cc_num = f.cc_num
    GROUP BY merchant
)
SELECT merchant, compromised_cards, clean_cards,
       compromised_cards / (compromised_cards + clean_cards)::DOUBLE AS compromised_share
FROM counts WHERE compromised_cards + clean_cards > 0
"""

MERCHANT_RISK_AT_SWIPE_SQL = f"""
WITH s AS ({SWIPES_SQL}),
c AS (SELECT trans_num, merchant, unix_time,
        count(*) FILTER (WHERE is_fraud IN (0, 1)) OVER w AS prior_swipes,
        count(*) FILTER (WHERE is_fraud = 1) OVER w AS prior_frauds
      FROM s WINDOW w AS (PARTITION BY merchant ORDER BY unix_time
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN prior_swipes > 0 THEN prior_frauds / prior_swipes END AS prior_fraud_rate FROM c
"""
