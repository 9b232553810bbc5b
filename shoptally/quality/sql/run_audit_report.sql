WITH attempts AS (
    SELECT DISTINCT *, (epoch_us(run_completed_at) - epoch_us(run_started_at)) / 1e6 AS seconds FROM model_runs
)
SELECT
    model_name,
    date_trunc('month', run_started_at AT TIME ZONE 'UTC')::DATE AS run_month,
    count(*) AS attempts,
    count(DISTINCT run_id) AS runs,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) - count(run_completed_at) AS unfinished,
    avg(seconds) FILTER (seconds >= 0) AS avg_seconds,
    max(seconds) FILTER (seconds >= 0) AS max_seconds,
    count(*) FILTER (seconds > 3600) AS over_one_hour,
    count(*) FILTER (seconds > 7200) AS over_two_hours,
    sum(rows_affected) FILTER (status = 'completed' AND seconds > 0)
        / sum(seconds) FILTER (status = 'completed' AND seconds > 0 AND rows_affected IS NOT NULL) AS rows_per_second
FROM attempts
GROUP BY 1, 2
