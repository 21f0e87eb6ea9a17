-- uses: power_forecast
with marked as (
    select *, is_low and lag(is_low) over w
        and valid_time = lag(valid_time) over w + interval 1 hour as continues
    from power_forecast
    where lead_day >= 0
    window w as (partition by zone, ingest_ts order by valid_time)
), numbered as (
    select *,
        sum(if(continues, 0, 1)) over (partition by zone, ingest_ts order by valid_time) as run
    from marked
)
select zone, ingest_ts, min(valid_time) as start_time,
    max(valid_time) + interval 1 hour as end_time,
    count(*) as duration_hours, avg(capacity_factor) as mean_factor,
    ingest_ts = (select max(w.ingest_ts) from raw_weather as w where w.zone = n.zone) as is_current
from numbered as n
where is_low
group by zone, ingest_ts, run
having duration_hours >= 24
