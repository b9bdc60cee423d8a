SELECT index_code, lag(loaded_at) OVER (PARTITION BY index_code ORDER BY loaded_at) AS silent_from,
       loaded_at AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (SELECT DISTINCT index_code, loaded_at FROM raw_holdings)
QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 100::BIGINT * 3600 * 1000000
