-- uses: weather_national
select distinct on (zone, valid_time)
    zone, valid_time,
    timezone(
        'Europe/Brussels', timezone('Europe/Brussels', valid_time)::date - interval 12 hours
    ) as cutoff_ts,
    * exclude (zone, valid_time)
from weather_national
where ingest_ts <= cutoff_ts
order by ingest_ts desc
