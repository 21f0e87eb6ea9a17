-- uses: timed_readings
select distinct on (zone, valid_time) *
from timed_readings
order by ingest_ts desc, actual_wind_mw desc nulls last, actual_solar_mw desc nulls last,
    columns('_mw$') desc nulls last
