SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, tipo, outcome,
       count(*) AS num_frames, min(frame_id) AS first_frame_id
FROM ${frame_events}
GROUP BY ALL
