-- Per source: repeated rows and records whose payload bytes repeat another record's.
WITH per_record AS (
  SELECT source, kafka_partition, kafka_offset, count(*) AS n_copies, max(value) AS value
  FROM feed_records GROUP BY source, kafka_partition, kafka_offset
)
SELECT source,
       CAST(sum(n_copies) AS BIGINT) AS n_rows,
       count(*) AS n_records,
       CAST(sum(n_copies) - count(*) AS BIGINT) AS n_repeated_rows,
       count(value) AS n_values,
       count(DISTINCT value) AS n_distinct_values,
       count(value) - count(DISTINCT value) AS n_redelivered
FROM per_record GROUP BY source
