WITH codes AS MATERIALIZED {security_codes},
splits AS MATERIALIZED {announced_splits},
quotes AS (
    SELECT security, trade_date, close_cents
    FROM closing_prices p JOIN codes c ON c.code = p.code AND day = trade_date
    WHERE close_cents > 0
    QUALIFY row_number() OVER (PARTITION BY security, trade_date ORDER BY published_at DESC, close_cents DESC) = 1
),
closes AS MATERIALIZED (
    SELECT q.security, trade_date AS day, close_cents * coalesce(product(ratio), 1) AS close
    FROM quotes q LEFT JOIN splits s ON s.security = q.security AND effective_on <= trade_date
    GROUP BY q.security, trade_date, close_cents
),
held AS MATERIALIZED (
    SELECT index_code, snapshot_date, security, weight_pct
    FROM {positions} JOIN codes ON code = symbol AND day = snapshot_date
    WHERE weight_pct > 0
),
days AS (
    SELECT index_code, trade_date, lag(trade_date) OVER (PARTITION BY index_code ORDER BY trade_date) AS day_before
    FROM (SELECT index_code, min(snapshot_date) AS first, max(snapshot_date) AS last FROM held GROUP BY ALL)
    JOIN trading_days ON is_open AND trade_date BETWEEN first AND last
),
sourced AS MATERIALIZED (
    SELECT d.*, max(snapshot_date) AS source_date
    FROM days d LEFT JOIN (SELECT DISTINCT index_code, snapshot_date FROM held) s
        ON s.index_code = d.index_code AND snapshot_date <= day_before
    GROUP BY ALL
),
factors AS (
    SELECT d.index_code, d.trade_date,
           sum(weight_pct * coalesce(now.close / start.close, 1))
             / sum(weight_pct * coalesce(before.close / start.close, 1)) AS daily_factor
    FROM sourced d JOIN held h ON h.index_code = d.index_code AND snapshot_date = source_date
    ASOF LEFT JOIN closes start ON start.security = h.security AND start.day <= source_date
    ASOF LEFT JOIN closes before ON before.security = h.security AND before.day <= day_before
    ASOF LEFT JOIN closes now ON now.security = h.security AND now.day <= d.trade_date
    GROUP BY ALL
)
SELECT index_code, trade_date, source_date, daily_factor,
       1000 * coalesce(product(daily_factor) OVER (PARTITION BY index_code ORDER BY trade_date), 1) AS index_level
FROM sourced LEFT JOIN factors USING (index_code, trade_date)
