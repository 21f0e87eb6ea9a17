-- uses: weather_national, latest_actuals
with readings as (
    select *, date_trunc('hour', valid_time) as h, (epoch_us(valid_time) - epoch_us(h)) / 36e8 as t
    from latest_actuals
)
select
    r.zone, r.valid_time, a.ingest_ts, t > 0 as is_interpolated,
    if(t = 0, a.wind_speed_120m_weighted,
        (1 - t) * a.wind_speed_120m_weighted + t * b.wind_speed_120m_weighted
    ) as wind_speed_120m_weighted,
    if(t = 0, a.shortwave_radiation_weighted,
        (1 - t) * a.shortwave_radiation_weighted + t * b.shortwave_radiation_weighted
    ) as shortwave_radiation_weighted,
    actual_wind_mw, actual_solar_mw
from readings as r
join weather_national as a on a.zone = r.zone and a.valid_time = h
left join weather_national as b
    on b.zone = r.zone and b.ingest_ts = a.ingest_ts and b.valid_time = h + interval 1 hour
where t = 0 or b.zone is not null
