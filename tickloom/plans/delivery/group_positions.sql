-- Every poll of a partition, for each group that follows its topic, with that group's latest commit there.
WITH commits AS (
    SELECT site_id, group_name, topic, partition_id, committed_at, max(committed_offset) AS committed_offset
    FROM group_commits WHERE group_commits.committed_offset IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT site_id, group_name, topic, min(committed_at) AS since FROM commits GROUP BY ALL
), watched AS (
    SELECT DISTINCT * FROM log_offsets JOIN followed USING (site_id, topic)
    WHERE end_offset IS NOT NULL AND polled_at >= since
)
SELECT w.*, c.committed_offset
FROM watched w ASOF LEFT JOIN commits c
    ON c.site_id = w.site_id AND c.group_name = w.group_name AND c.topic = w.topic
   AND c.partition_id = w.partition_id AND c.committed_at <= w.polled_at
