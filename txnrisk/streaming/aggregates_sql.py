"""Reference SQL (DuckDB dialect) of the final results of the aggregate streams."""

from txnrisk.plans.layers_sql import SILVER_SQL
from txnrisk.plans.wallet_sql import DEST_FAN_IN_SQL

STREAM_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, source_tag, count(*) AS "rows",
       CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows
FROM ({SILVER_SQL}) s WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

STREAM_DEST_FAN_IN_SQL = DEST_FAN_IN_SQL
