-- uses: payload_validation
select
    l.zone,
    timezone('UTC', strptime(unnest(location ->> '$.hourly.time[*]'), '%Y-%m-%dT%H:%M'))
        as valid_time,
    pulled_at as ingest_ts,
    timezone('UTC', pulled_at)::date as ingest_date,
    lat, lon, wind_mw, solar_mw,
    unnest(location ->> '$.hourly.wind_speed_10m[*]')::double as wind_speed_10m,
    unnest(location ->> '$.hourly.wind_speed_80m[*]')::double as wind_speed_80m,
    unnest(location ->> '$.hourly.wind_speed_120m[*]')::double as wind_speed_120m,
    unnest(location ->> '$.hourly.wind_speed_180m[*]')::double as wind_speed_180m,
    unnest(location ->> '$.hourly.shortwave_radiation[*]')::double as shortwave_radiation,
    unnest(location ->> '$.hourly.direct_radiation[*]')::double as direct_radiation,
    unnest(location ->> '$.hourly.diffuse_radiation[*]')::double as diffuse_radiation
from payload_locations as l
join grid_cells using (zone, cell_no)
where pull_id in (select pull_id from payload_validation where locations is not null)
