-- uses: timed_readings
select distinct on (p.zone, p.ingest_ts)
    p.zone, p.ingest_ts, r.valid_time as known_valid_time, r.ingest_ts as known_ingest_ts,
    actual_wind_mw, actual_solar_mw
from (select distinct zone, ingest_ts from raw_weather) as p
left join timed_readings as r
    on r.zone = p.zone and r.ingest_ts <= p.ingest_ts and r.valid_time <= p.ingest_ts
order by known_valid_time desc, known_ingest_ts desc,
    actual_wind_mw desc nulls last, actual_solar_mw desc nulls last
