-- A row is only told the faults of the first tier that it fails.
SELECT * FROM all_faults QUALIFY tier = min(tier) OVER (PARTITION BY source, seq_no)
