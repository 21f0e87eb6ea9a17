-- uses: model_keys
with models (name) as (
    values ('staging_weather'), ('staging_generation'), ('weather_national'), ('forecast_vs_actual')
), results (model, test_name, column_name, failures) as (
    select name, 'not_null', 'zone',
        (select count(*) from model_keys where model = name and zone is null)
    from models
    union all
    select name, 'not_null', 'valid_time',
        (select count(*) from model_keys where model = name and valid_time is null)
    from models
    union all
    select name, 'not_null', 'ingest_ts',
        (select count(*) from model_keys where model = name and ingest_ts is null)
    from models
    union all
    select name, 'accepted_values', 'zone',
        (select count(distinct zone) from model_keys where model = name and zone <> 'DE')
    from models
    where name like 'staging%'
    union all
    select name, 'unique_combination',
        'zone,valid_time,ingest_ts' || if(name = 'staging_weather', ',lat,lon', ''),
        (
            select count(*) from (select *, count(*) as n from model_keys group by all)
            where model = name and n > 1
        )
    from models
    union all
    select 'forecast_vs_actual', 'lead_time_floor', 'lead_seconds', count(*)
    from forecast_vs_actual
    where lead_seconds < -86400
)
select *, failures = 0 as passed from results
