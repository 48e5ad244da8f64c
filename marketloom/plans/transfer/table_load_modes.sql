SELECT load_no, pt_channel, outcome, count(*) AS row_count, count(DISTINCT pt_ym) AS month_count
FROM (VALUES (1, 'created', 'jd'), (2, 'replaced', 'tmall'), (3, 'appended', NULL), (4, 'refused', NULL))
     loads(load_no, outcome, only_channel)
JOIN item_feed ON only_channel IS NULL OR pt_channel = only_channel
GROUP BY ALL
