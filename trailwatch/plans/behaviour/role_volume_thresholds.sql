-- Each role's five-minute query counts. The estimated quantiles are tested by their ranks.
-- omits: p50, p95, p99
SELECT role_name, count(*) AS buckets, count(*) FILTER (queries >= 50) AS alerting_buckets,
       max(queries) AS max_count
FROM role_bucket_counts
GROUP BY role_name
