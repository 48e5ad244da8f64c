SELECT regexp_replace(COLUMNS(* EXCLUDE crawl_time), '[\t\r\n]', '', 'g'), crawl_time
FROM (SELECT pt_channel, pt_ym, * EXCLUDE (pt_channel, pt_ym) FROM item_feed)
