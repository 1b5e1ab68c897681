-- One shard row per item id: lowest shard, then smallest seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY shard, seq) AS rn FROM panel_shards)
WHERE rn = 1
