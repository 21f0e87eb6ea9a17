select 'raw_weather' as source_name, zone, valid_time, ingest_ts from raw_weather
union all
select 'raw_generation', zone, valid_time, ingest_ts from raw_generation
