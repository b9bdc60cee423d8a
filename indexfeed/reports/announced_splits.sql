SELECT security, effective_on, arg_max(new_shares / old_shares, split_id) AS ratio
FROM share_splits s JOIN {security_codes} c ON c.code = s.code AND day = effective_on
WHERE new_shares > 0 AND old_shares > 0
GROUP BY ALL
