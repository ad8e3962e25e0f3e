-- The pumps and dumps of the relation "ticks". Going through text rounds the shortest decimal form.
SELECT * REPLACE (if(cambio_pct > 0, 'pump', 'dump') AS tipo),
       'ALERTA ' || if(cambio_pct > 0, 'PUMP', 'DUMP') || ' en ' || par || ': '
           || cambio_pct::VARCHAR::DECIMAL(38, 2) || '%' AS message
FROM ticks
WHERE abs(cambio_pct) > 3 AND par <> ''
