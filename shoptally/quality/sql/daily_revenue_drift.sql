-- uses: daily_revenue, daily_revenue_incremental
WITH cells AS (
    SELECT *
    FROM (
        SELECT build, date_day, COLUMNS(* EXCLUDE (build, date_day, written_by_run))::DOUBLE
        FROM (
            SELECT 'incremental' AS build, * FROM daily_revenue_incremental
            UNION ALL BY NAME SELECT 'full' AS build, * FROM daily_revenue
            -- Lists every column even if there are no days.
            UNION ALL BY NAME SELECT 'full' AS build
        )
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (build, date_day))))
),
compared AS (
    SELECT
        expected.column_name,
        expected.date_day,
        CASE WHEN actual.build IS NOT NULL THEN coalesce(
            abs(actual.cell - expected.cell) <= abs(expected.cell) * 1e-9,
            actual.cell IS NOT DISTINCT FROM expected.cell
        ) END AS agrees
    FROM (FROM cells WHERE build = 'full') expected
    LEFT JOIN (FROM cells WHERE build = 'incremental') actual USING (date_day, column_name)
)
SELECT
    column_name,
    count(*) FILTER (agrees) AS matching,
    count(*) FILTER (NOT agrees) AS differing,
    count(date_day) FILTER (agrees IS NULL) AS missing,
    0::BIGINT AS unexpected,
    0::BIGINT AS repeated
FROM compared
GROUP BY ALL
