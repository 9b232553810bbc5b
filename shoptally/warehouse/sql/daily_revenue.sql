-- uses: daily_revenue_by_run
SELECT * EXCLUDE (written_by_run, last_touched_by) FROM daily_revenue_by_run WHERE written_by_run = 3
