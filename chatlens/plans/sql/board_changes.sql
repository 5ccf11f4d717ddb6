WITH {{timeline_ctes}},
     timeline AS (
       SELECT as_of, board, (rn - skip)::INTEGER AS rank, channel AS name, value FROM (
         SELECT *, row_number() OVER (PARTITION BY as_of, board ORDER BY value DESC, channel DESC) AS rn FROM entries
       ) WHERE rn > skip AND rn <= skip + 10),
     closes AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS later FROM instants),
     before AS (SELECT c.later AS as_of, t.* EXCLUDE (as_of) FROM timeline t JOIN closes c USING (as_of) WHERE c.later IS NOT NULL)
SELECT coalesce(t.as_of, b.as_of) AS as_of, coalesce(t.board, b.board) AS board, coalesce(t.rank, b.rank) AS rank, t.name, t.value
FROM timeline t FULL JOIN before b ON t.as_of = b.as_of AND t.board = b.board AND t.rank = b.rank
WHERE t.name IS DISTINCT FROM b.name OR t.value IS DISTINCT FROM b.value
