-- uses: capacity_factors
with thresholds (threshold_percent) as (
    values (5), (10), (15), (20)
), below as (
    select zone, threshold_percent, epoch(hour_start) / 3600
        - row_number() over (partition by zone, threshold_percent order by hour_start) as run
    from capacity_factors, thresholds
    where round(capacity_factor, 9) < threshold_percent / 100
), runs as (
    select *, count(*) as hours from below group by all
), trials as (
    from (select distinct zone from capacity_factors), thresholds,
        (values (6), (12), (24), (48), (72)) as durations (min_hours)
)
select t.*, count(hours) as event_count,
    ifnull(sum(hours), 0)::bigint as total_hours, ifnull(max(hours), 0) as longest_hours
from trials as t
left join runs as r
    on r.zone = t.zone and r.threshold_percent = t.threshold_percent and hours >= min_hours
group by all
