with reweighted as (
    select w.* exclude (wind_mw, solar_mw), g.zone is null as is_unmatched,
        ifnull(g.wind_mw, 0) as wind_mw, ifnull(g.solar_mw, 0) as solar_mw
    from raw_weather as w
    left join (
        select zone, lat, lon, sum(wind_mw) as wind_mw, sum(solar_mw) as solar_mw
        from grid_cells
        group by all
    ) as g on g.zone = w.zone and g.lat = w.lat and g.lon = w.lon
)
select
    zone, valid_time, ingest_ts,
    sum(columns('^wind_speed_.*') * wind_mw) / nullif(sum(wind_mw), 0) as "\0_weighted",
    sum(columns('.*_radiation$') * solar_mw) / nullif(sum(solar_mw), 0) as "\0_weighted",
    sum(columns('^(wind|solar)_mw$')) as "total_\0",
    count(*) filter (is_unmatched) as unmatched_rows
from reweighted
group by all
