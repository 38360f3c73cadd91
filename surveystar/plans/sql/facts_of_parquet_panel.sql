WITH staged AS {{plans/ingest_parquet_to_staging}}
SELECT * FROM {{plans/described_facts}}
