with pulled as (
    select zone, lat, lon, ingest_ts, max(wind_mw) as wind_mw, max(solar_mw) as solar_mw
    from (from raw_weather qualify ingest_ts = max(ingest_ts) over (partition by zone))
    group by all
), grid as (
    select zone, lat, lon, max(wind_mw) as wind_mw, max(solar_mw) as solar_mw
    from grid_cells
    where zone in (select zone from pulled)
    group by all
)
select zone, lat, lon,
    case
        when g.wind_mw is null then 'not_in_grid'
        when p.wind_mw is null then 'not_pulled'
        else 'other_weights'
    end as drift,
    p.wind_mw as pulled_wind_mw, p.solar_mw as pulled_solar_mw,
    g.wind_mw as grid_wind_mw, g.solar_mw as grid_solar_mw
from pulled as p
full join grid as g using (zone, lat, lon)
where p.wind_mw is distinct from g.wind_mw or p.solar_mw is distinct from g.solar_mw
