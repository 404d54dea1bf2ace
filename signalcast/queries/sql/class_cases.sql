-- One case per judged forecast and class.
SELECT model_name, split_name, class_index, class_probs[class_index + 1] AS score, class_index = true_class AS positive
FROM (SELECT *, unnest([0, 1, 2]) AS class_index FROM judged_classes)
