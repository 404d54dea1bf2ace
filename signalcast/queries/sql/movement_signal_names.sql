-- The names of the movement model's signals, in their order.
SELECT ['return_scaled'] || coalesce(list(keyword || '_score' ORDER BY keyword), [])
       || ['event_prob', 'volume_buy', 'volume_sell'] AS signal_names
FROM (SELECT DISTINCT keyword FROM normalize_interest WHERE geo = 'US')
