SELECT index_code, snapshot_date, count(*) AS holding_count, sum(share * share) AS hhi, 1 / hhi AS effective_holdings,
       max(share) AS largest_share, list_sum(max(share, 5)) AS top_five_share
FROM {position_shares}
GROUP BY index_code, snapshot_date
