WITH {{timeline_ctes}}
SELECT as_of, board, (rn - skip)::INTEGER AS rank, channel AS name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of, board ORDER BY value DESC, channel DESC) AS rn FROM entries
) WHERE rn > skip AND rn <= skip + 10
