SELECT 'by_year' AS report, calendar_year, NULL::VARCHAR AS platform, total_transactions
FROM ${transactions_by_year}
UNION ALL
SELECT 'by_platform', NULL, platform, total_transactions FROM ${transactions_by_platform}
