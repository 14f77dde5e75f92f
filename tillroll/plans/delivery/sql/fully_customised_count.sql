SELECT count(*) AS pizzas_with_both_changes
FROM ${line_dispatch_pairs}
WHERE ok_strict AND len(exclusions) > 0 AND len(extras) > 0
