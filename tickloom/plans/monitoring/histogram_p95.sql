WITH buckets AS (
    SELECT metric, us, value, TRY_CAST(labels['le'] AS DOUBLE) AS bound,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(labels))
                                     IF e.value <> '' AND e.key <> 'le'], ','), '') AS histogram
    FROM ${clean_samples}
    WHERE ends_with(metric, '_bucket')
      AND regexp_full_match(labels['le'], '\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
), counters AS (
    SELECT metric, {'histogram': histogram, 'bound': bound} AS series, us, max(value) AS value,
           NULL AS labels, 300 AS range_s
    FROM buckets
    GROUP BY metric, histogram, bound, us
), counts AS (
    SELECT metric, series.histogram AS histogram, series.bound AS bound, t,
           max(increase) OVER (PARTITION BY metric, series.histogram, t ORDER BY series.bound) AS n
    FROM ${counter_growth}
), histograms AS (
    SELECT metric, histogram, t, [0::DOUBLE] || list(bound ORDER BY bound) AS bounds,
           [0::DOUBLE] || list(n ORDER BY bound) AS ns, 0.95::DOUBLE * max(n) AS wanted
    FROM counts
    GROUP BY metric, histogram, t
    HAVING isinf(max(bound)) AND count(*) > 1
), located AS (
    SELECT *, 2 + len([n FOR n IN ns[2:] IF n < wanted]) AS i FROM histograms
)
SELECT metric, histogram AS series, t,
       CASE WHEN wanted = 0 THEN NULL
            WHEN isinf(bounds[i]) THEN bounds[i - 1]
            ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (wanted - ns[i - 1]) / (ns[i] - ns[i - 1])
       END AS p95
FROM located
