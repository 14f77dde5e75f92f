SELECT runner_id,
    exact_ratio(100 * sum(ok_lenient::INT), count(*))::DECIMAL(5, 2) AS success_percentage
FROM ${clean_deliveries}
GROUP BY runner_id
