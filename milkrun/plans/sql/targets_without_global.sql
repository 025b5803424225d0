-- Platform-target dates without a global target.
SELECT base_date, COUNT(*) AS platforms FROM platform_target
WHERE base_date NOT IN (SELECT base_date FROM global_target)
GROUP BY 1
