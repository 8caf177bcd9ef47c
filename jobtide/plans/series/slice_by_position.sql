SELECT 'diagnostics' AS slice_name, * FROM positioned WHERE pos >= 13
UNION ALL
SELECT 'backtest', * FROM positioned WHERE pos >= 130 AND pos < 150
