-- uses: latest_actuals
with speeds as (
    select zone, valid_time, ingest_ts,
        sum(wind_speed_120m * wind_mw) / nullif(sum(wind_mw), 0) as weighted,
        avg(wind_speed_120m) as plain,
        last(wind_speed_120m order by wind_mw, wind_speed_120m) as single_point
    from raw_weather
    where wind_speed_120m is not null
        and valid_time >= ingest_ts and valid_time < ingest_ts + interval 24 hours
    group by all
    having sum(wind_mw) > 0
)
select zone, method, count(*) as pairs,
    case when pairs >= 3 and max(speed) - min(speed) >= 1e-9
        and max(actual_wind_mw) - min(actual_wind_mw) >= 1e-9 then corr(speed, actual_wind_mw)
    end as correlation
from (unpivot speeds on weighted, plain, single_point into name method value speed)
join latest_actuals using (zone, valid_time)
where actual_wind_mw is not null
group by zone, method
