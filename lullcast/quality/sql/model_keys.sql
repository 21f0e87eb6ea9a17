-- uses: forecast_vs_actual
select 'staging_weather' as model, zone, valid_time, ingest_ts, lat, lon from raw_weather
union all
select 'staging_generation', zone, valid_time, ingest_ts, null, null from raw_generation
union all
select 'weather_national', zone, valid_time, ingest_ts, null, null from weather_national
union all
select 'forecast_vs_actual', zone, valid_time, ingest_ts, null, null from forecast_vs_actual
