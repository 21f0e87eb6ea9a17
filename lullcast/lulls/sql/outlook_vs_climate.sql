-- uses: power_forecast, archive_factors
with coming as (
    select zone, timezone('UTC', valid_time)::date as outlook_day, ingest_ts,
        avg(capacity_factor) as forecast_factor
    from power_forecast
    where valid_time = date_trunc('hour', valid_time)
        and (zone, ingest_ts) in (select (zone, max(ingest_ts)) from raw_weather group by zone)
        and outlook_day > timezone('UTC', ingest_ts)::date
    group by all
    having count(*) = 24
), past as (
    select zone, timezone('UTC', hour_start)::date as past_day, avg(capacity_factor) as factor
    from archive_factors
    group by all
    having count(*) = 24
)
select c.zone, outlook_day, ingest_ts, forecast_factor, count(factor) as past_days,
    avg(factor) as normal_factor,
    avg((round(factor, 9) < round(forecast_factor, 9))::int) as weaker_share
from coming as c
left join past as p on p.zone = c.zone and month(past_day) = month(outlook_day)
group by all
