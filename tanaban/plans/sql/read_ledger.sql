-- Distinct finished keys per kind with their row count and first shard.
SELECT kind, entry, count(*) AS rows, min(shard) AS first_shard
FROM ledger_entries WHERE coalesce(entry, '') <> '' GROUP BY kind, entry
