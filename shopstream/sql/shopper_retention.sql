-- Weekly cohorts by first activity and their active shoppers in each later week.
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week
    FROM raw_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), placed AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks
), sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size,
       count(*) AS active_shoppers, count(*) / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
