-- Top five words of the eight largest topics, outliers (-1) left out.
WITH dedup AS (
  SELECT topic_id, term, max(weight) AS weight FROM model_terms GROUP BY topic_id, term
), ranked AS (
  SELECT topic_id, term, weight,
         row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term ASC) AS rank
  FROM dedup
), largest AS (
  SELECT topic_id FROM model_topics WHERE topic_id <> -1
  ORDER BY topic_size DESC, topic_id ASC LIMIT 8
)
SELECT r.topic_id, CAST(r.rank AS INTEGER) AS rank, r.term, r.weight
FROM ranked r JOIN largest USING (topic_id) WHERE r.rank <= 5
