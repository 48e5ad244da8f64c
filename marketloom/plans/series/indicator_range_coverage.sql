WITH days AS (
    SELECT indicator_name, ymd, max(obs_value) FILTER (isfinite(obs_value) AND obs_value <> -99999999) AS own
    FROM indicator_series WHERE ymd BETWEEN '2025-01-01' AND '2025-12-31' GROUP BY ALL
)
SELECT indicator_name, count(own) AS valid_days, count(ymd) - count(own) AS missing_days,
       min(ymd) FILTER (own IS NOT NULL) AS first_ymd, max(ymd) FILTER (own IS NOT NULL) AS last_ymd,
       arg_min(own, ymd) AS first_obs, arg_max(own, ymd) AS last_obs
FROM (SELECT DISTINCT indicator_name FROM indicator_series) LEFT JOIN days USING (indicator_name)
GROUP BY indicator_name
