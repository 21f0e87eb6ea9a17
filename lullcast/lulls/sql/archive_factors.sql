select zone, valid_time as hour_start,
    (actual_wind_mw + actual_solar_mw) / installed_mw as capacity_factor
from (
    select distinct on (zone, valid_time) *
    from generation_history
    where valid_time = date_trunc('hour', valid_time)
    order by ingest_ts desc, actual_wind_mw desc nulls last, actual_solar_mw desc nulls last,
        installed_mw desc nulls last
)
where installed_mw > 0 and actual_wind_mw + actual_solar_mw is not null
