with cells as (
    select *,
        if(wind_speed_120m < 10 or wind_speed_120m > 90, 0, least(1, (wind_speed_120m / 45) ^ 3))
            * wind_mw as wind,
        least(1, greatest(0, shortwave_radiation / 1000)) * solar_mw as solar
    from raw_weather
    where valid_time is not null and wind_speed_120m + shortwave_radiation is not null
)
select
    zone, valid_time, ingest_ts,
    floor((epoch_us(valid_time) - epoch_us(ingest_ts)) / 864e8)::int as lead_day,
    sum(wind) / nullif(sum(wind_mw), 0) as wind_factor,
    sum(solar) / nullif(sum(solar_mw), 0) as solar_factor,
    sum(wind + solar) / nullif(sum(wind_mw + solar_mw), 0) as capacity_factor,
    round(capacity_factor, 9) < 0.1 as is_low
from cells
group by zone, valid_time, ingest_ts
having sum(wind_mw + solar_mw) > 0
