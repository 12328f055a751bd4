WITH pairs AS (
  SELECT t.fisc_per, t.component, [t.total_ppv, t.total_uv, t.total_srmv, t.total_abs] AS reported,
         [sum(c.ppv), sum(c.uv), sum(c.srmv), sum(c.absorption)] AS carried
  FROM variance_feed_totals t
  LEFT JOIN material_component_costs c ON c.fisc_per = t.fisc_per AND c.component = t.component
  GROUP BY ALL
), kinds AS (
  SELECT fisc_per, component, unnest(['ppv', 'uv', 'srmv', 'absorption']) AS variance,
         unnest(reported) AS feed_total, coalesce(unnest(carried), 0) AS allocated
  FROM pairs
)
SELECT *, if(abs(feed_total - allocated) < 0.5, 0, feed_total - allocated) AS difference,
       difference = 0 AS balanced
FROM kinds
