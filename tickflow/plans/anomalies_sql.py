"""DuckDB reference queries for ``plans.anomalies``."""

from tickflow.plans.shared_sql import (
    ANOMALIES,
    CANDLES,
    MENTIONS,
    MERGED_CANDLES,
    alerts,
    anomalies,
    build_volume_zscores_sql,
)

VOLUME_SCORES = build_volume_zscores_sql(
    f"SELECT symbol, window_start, volume FROM ({CANDLES})"
)

VOLUME_ANOMALIES = ANOMALIES

ANOMALY_REVISIONS = f"""
SELECT symbol, detected_at,
       CASE WHEN later.anomaly_score IS NULL THEN 'withdrawn'
            WHEN earlier.anomaly_score IS NULL THEN 'added' ELSE 'kept' END AS status,
       later.anomaly_score
FROM ({ANOMALIES}) earlier
FULL JOIN ({anomalies(MERGED_CANDLES)}) later USING (symbol, detected_at)
"""

ALERTS = alerts(ANOMALIES)

EXPLAINED_ANOMALIES = f"""
WITH mentioned AS MATERIALIZED ({MENTIONS})
SELECT found.symbol, detected_at, anomaly_score,
       (SELECT count(*) FROM mentioned
        WHERE mentioned.symbol = found.symbol AND created_at < detected_at
          AND created_at >= detected_at - INTERVAL 30 MINUTE) AS posts_before,
       market_cap_rank
FROM ({ANOMALIES}) found ASOF LEFT JOIN market_metadata record
  ON record.symbol = found.symbol AND epoch_ms(polled_at) <= detected_at
"""

VOLUME_BASELINES = f"""
WITH centred AS (
    SELECT symbol, hour(window_start)::INTEGER AS hour_of_day, volume,
           median(volume) OVER (PARTITION BY symbol, hour(window_start)) AS median_volume
    FROM ({CANDLES}) WHERE isfinite(volume) AND volume >= 0)
SELECT symbol, hour_of_day, count(*) AS candles, median_volume,
       median(abs(volume - median_volume)) AS mad_volume,
       median_volume + 3 * 1.4826 * mad_volume AS alert_volume
FROM centred GROUP BY symbol, hour_of_day, median_volume
"""
