-- Platform names shared once lower- or upper-cased, with the id each loader picks.
SELECT 'lower' AS fold, lower(platform_name) AS folded_name, list(DISTINCT platform_id ORDER BY platform_id) AS ids,
       MIN(platform_id) AS chosen
FROM platform GROUP BY 2 HAVING COUNT(DISTINCT platform_id) >= 2
UNION ALL
SELECT 'upper', upper(platform_name), list(DISTINCT platform_id ORDER BY platform_id), MAX(platform_id)
FROM platform GROUP BY 2 HAVING COUNT(DISTINCT platform_id) >= 2
