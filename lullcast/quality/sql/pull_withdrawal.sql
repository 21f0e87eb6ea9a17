-- uses: forecast_vs_actual, duplicate_keys, lead_time_guard, source_keys
with withdrawn as (
    select source_name, zone, ingest_ts
    from source_keys
    where valid_time is null or zone not in (select zone from bidding_zones)
    union
    select source_name, zone, ingest_ts from duplicate_keys
    union
    select 'raw_weather', zone, ingest_ts from lead_time_guard
), remaining as (
    select distinct on (zone, valid_time) zone, valid_time,
        wind_onshore_actual_aggregated + ifnull(wind_offshore_actual_aggregated, 0) as new_wind_mw,
        solar_actual_aggregated as new_solar_mw
    from raw_generation
    anti join (from withdrawn where source_name = 'raw_generation') using (zone, ingest_ts)
    order by ingest_ts desc, new_wind_mw desc nulls last, new_solar_mw desc nulls last
), rebuilt as (
    select zone, valid_time, ingest_ts, new_wind_mw, new_solar_mw, true as stays
    from forecast_vs_actual
    join remaining using (zone, valid_time)
    anti join (from withdrawn where source_name = 'raw_weather') using (zone, ingest_ts)
)
select zone, valid_time, ingest_ts, if(stays, 'restated', 'removed') as change,
    actual_wind_mw as old_wind_mw, actual_solar_mw as old_solar_mw, new_wind_mw, new_solar_mw
from forecast_vs_actual
left join rebuilt using (zone, valid_time, ingest_ts)
where stays is null
    or round(old_wind_mw, 6) is distinct from round(new_wind_mw, 6)
    or round(old_solar_mw, 6) is distinct from round(new_solar_mw, 6)
