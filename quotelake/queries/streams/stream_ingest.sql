SELECT
    poll_id, position, id AS cryptocurrency_id,
    quotes.price_usd, quotes.market_cap_usd, quotes.volume_usd_24hr, observed_at AS "timestamp",
    CASE sign(try_cast(sent.change_percent_24hr AS DOUBLE))
        WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'STABLE'
    END AS direction,
    row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, poll_id DESC, position DESC) = 1
        AND coalesce(assets.created_at <= observed_at, true) AS is_current
FROM $checked_quotes AS quotes
LEFT JOIN assets USING (id)
WHERE bad_fields = ''
