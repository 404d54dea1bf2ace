SELECT entry_id, predicted_class, ['steady', 'up', 'down'][predicted_class + 1] AS direction,
       class_probs[predicted_class + 1] AS confidence
FROM (
    SELECT *, CASE WHEN len(class_probs) = 3 AND len(list_filter(class_probs, lambda p: isfinite(p))) = 3
                   THEN list_position(class_probs, list_max(class_probs)) - 1 END AS predicted_class
    FROM forecast_log
)
