-- uses: latest_actuals
with marked as (
    select zone, valid_time, round(actual_wind_mw, 6) as wind_mw,
        wind_mw = lag(wind_mw) over w
            and valid_time <= lag(valid_time) over w + interval 1 hour as continues
    from latest_actuals
    window w as (partition by zone order by valid_time)
), numbered as (
    select *, sum(if(continues, 0, 1)) over (partition by zone order by valid_time) as run
    from marked
)
select zone, min(valid_time) as first_time, max(valid_time) as last_time, count(*) as readings,
    wind_mw
from numbered
where wind_mw > 0
group by zone, run, wind_mw
having last_time >= first_time + interval 4 hours
