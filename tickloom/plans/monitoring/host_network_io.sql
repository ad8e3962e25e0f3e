WITH counters AS (
    SELECT *, 60 AS range_s, coalesce(labels['device'], '') AS device FROM ${clean_samples}
    WHERE metric IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total')
      AND device <> 'lo' AND NOT starts_with(device, 'docker')
)
SELECT if(metric = 'node_network_receive_bytes_total', 'recv', 'send') AS direction, series,
       coalesce(labels['instance'], '') AS instance, coalesce(labels['device'], '') AS device, t,
       rate AS bytes_per_s
FROM ${counter_growth}
