-- uses: daily_revenue_by_run
SELECT * EXCLUDE (written_by_run, last_touched_by), last_touched_by AS written_by_run
FROM daily_revenue_by_run
WHERE written_by_run = 3
