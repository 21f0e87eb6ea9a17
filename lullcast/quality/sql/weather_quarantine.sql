with verdicts as (
    select zone, ingest_date, copies,
        case
            when zone not in (select zone from bidding_zones) then 'unknown_zone'
            when valid_time is null then 'null_valid_time'
            when valid_time < ingest_ts - interval 24 hours then 'stale'
            when count(*) over (partition by zone, valid_time, ingest_ts, lat, lon) > 1
                then 'conflict'
            when wind_speed_10m not between 0 and 300 or wind_speed_80m not between 0 and 300
                or wind_speed_120m not between 0 and 300 or wind_speed_180m not between 0 and 300
                or shortwave_radiation not between 0 and 1400
                or direct_radiation not between 0 and 1400
                or diffuse_radiation not between 0 and 1400 then 'out_of_range'
            else 'clean'
        end as verdict
    from (select *, count(*) as copies from raw_weather group by all)
)
select zone, ingest_date, verdict, count(*) as row_count, sum(copies - 1)::bigint as copies_dropped
from verdicts
group by all
