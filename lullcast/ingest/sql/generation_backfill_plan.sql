with reported as (
    select zone, area_code, timezone('Europe/Brussels', valid_time)::date as local_day,
        date_trunc('hour', valid_time) as hour_start
    from raw_generation
    join bidding_zones using (zone)
    where valid_time is not null
), expected as (
    select zone, area_code, unnest(generate_series(
        min(local_day), (select max(local_day) from reported), interval 1 day
    ))::date as local_day
    from reported
    group by zone, area_code
)
select
    zone, local_day, area_code,
    timezone('Europe/Brussels', local_day::timestamp) as window_start,
    timezone('Europe/Brussels', (local_day + 1)::timestamp) as window_end,
    ((epoch(window_end) - epoch(window_start)) / 3600)::int as expected_hours,
    count(distinct hour_start)::int as covered_hours
from expected
left join reported using (zone, area_code, local_day)
group by zone, local_day, area_code
having covered_hours < expected_hours
