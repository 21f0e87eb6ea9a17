with versions as (
    select zone, lat, lon, valid_time, ingest_ts, max(wind_speed_120m) as speed,
        floor((epoch_us(valid_time) - epoch_us(ingest_ts)) / 864e8)::int as lead_day
    from raw_weather
    where wind_speed_120m is not null and valid_time >= ingest_ts
    group by all
), errors as (
    select *, speed - first(speed) over newest_first as error
    from versions
    window newest_first as (partition by zone, lat, lon, valid_time order by ingest_ts desc)
    qualify first(lead_day) over newest_first = 0 and row_number() over newest_first > 1
)
select zone, lat, lon, lead_day, count(*) as pairs,
    avg(error) as bias, avg(abs(error)) as mae, sqrt(avg(error ^ 2)) as rmse
from errors
group by all
