select
    zone, valid_time, ingest_ts,
    sum(columns('^wind_speed_.*') * wind_mw) / nullif(sum(wind_mw), 0) as "\0_weighted",
    sum(columns('.*_radiation$') * solar_mw) / nullif(sum(solar_mw), 0) as "\0_weighted",
    sum(columns('^(wind|solar)_mw$')) as "total_\0"
from raw_weather
group by all
