WITH staged AS (FROM staged_rows)
SELECT * EXCLUDE (year) FROM {{plans/described_facts}}
