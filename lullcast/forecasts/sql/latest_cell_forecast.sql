select zone, lat, lon, valid_time, ingest_ts, versions, max(columns('^wind_speed_|_radiation$'))
from (
    select *, count(distinct ingest_ts) over cell_hour as versions
    from raw_weather
    where valid_time is not null
    window cell_hour as (partition by zone, lat, lon, valid_time)
    qualify ingest_ts = max(ingest_ts) over cell_hour
)
group by all
