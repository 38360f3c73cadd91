WITH staged AS {{plans/ingest_csv_to_staging}}
SELECT * FROM {{plans/described_facts}}
