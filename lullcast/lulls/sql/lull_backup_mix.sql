-- uses: lull_events, hourly_generation
select g.zone, series,
    count(e.zone) as lull_hours, count(*) - count(e.zone) as other_hours,
    avg(mean_mw) filter (e.zone is not null) as lull_mean_mw,
    avg(mean_mw) filter (e.zone is null) as other_mean_mw,
    max(mean_mw) filter (e.zone is not null) as lull_peak_mw
from hourly_generation as g
left join lull_events as e on e.zone = g.zone and hour_start >= start_time and hour_start < end_time
where g.zone in (select zone from lull_events)
group by all
