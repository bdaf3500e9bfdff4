"""Reference SQL (DuckDB dialect) of the bronze landing jobs: rows per tag."""

INGEST_BRONZE_SQL = """
SELECT 'kaggle_primary' AS source_tag, count(*) AS rows_written FROM card_swipes
UNION ALL SELECT 'ulb_benchmark', count(*) FROM anon_card_txns
UNION ALL SELECT 'paysim', count(*) FROM wallet_txns
"""

STREAM_INGEST_BRONZE_SQL = INGEST_BRONZE_SQL
