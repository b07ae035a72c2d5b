-- The keyword table a saved and reloaded model serves: equal to the served model's.
WITH dedup AS (
  SELECT topic_id, term, max(weight) AS weight FROM model_terms GROUP BY topic_id, term
), ranked AS (
  SELECT topic_id, term, weight,
         row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term ASC) AS rank
  FROM dedup
)
SELECT topic_id, CAST(rank AS INTEGER) AS rank, term, weight FROM ranked WHERE rank <= 10
