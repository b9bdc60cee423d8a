WITH merged AS MATERIALIZED {ingest_into_raw_history}
SELECT * FROM (WITH raw_holdings AS (SELECT * FROM merged) SELECT * FROM {refine_history})
