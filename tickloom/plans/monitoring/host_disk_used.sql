WITH root AS (SELECT * FROM ${resampled} WHERE labels['mountpoint'] = '/')
SELECT series, coalesce(free.labels['instance'], '') AS instance, t,
       100 - free.value / nullif(size.value, 0) * 100 AS used_pct,
       CASE WHEN round(used_pct, 6) >= 90 THEN 'red' WHEN round(used_pct, 6) >= 70 THEN 'yellow'
            WHEN used_pct IS NOT NULL THEN 'green' END AS band
FROM root free JOIN root size USING (series, t)
WHERE free.metric = 'node_filesystem_avail_bytes' AND size.metric = 'node_filesystem_size_bytes'
