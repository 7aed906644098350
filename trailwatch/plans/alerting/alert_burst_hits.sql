-- The bursts behind the two counting alert rules.
SELECT rule_name, 2 AS severity, user_name, bucket_start, events FROM counted_buckets
