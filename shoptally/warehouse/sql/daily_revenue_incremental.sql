-- uses: daily_revenue_by_run
SELECT * EXCLUDE (last_touched_by)
FROM daily_revenue_by_run offered
WHERE NOT EXISTS (
    SELECT 1 FROM daily_revenue_by_run earlier
    WHERE earlier.written_by_run < offered.written_by_run AND earlier.date_day >= offered.date_day
)
