-- uses: zone_links, lull_events
with recursive touching as (
    select (a.start_time, a.zone) as event, (b.start_time, b.zone) as other, b.end_time
    from lull_events as a
    join lull_events as b on a.start_time < b.end_time and b.start_time < a.end_time
    join zone_links on zone_a = least(a.zone, b.zone) and zone_b = greatest(a.zone, b.zone)
), reachable (zone, start_time, other, end_time) as (
    select zone, start_time, (start_time, zone), end_time from lull_events
    union
    select r.zone, r.start_time, t.other, t.end_time
    from reachable as r
    join touching as t on t.event = r.other
)
select zone, start_time, min(other)[2] as system_zone, min(other)[1] as system_start,
    max(end_time) as system_end, count(*) as system_events, count(distinct other[2]) as system_zones
from reachable
group by zone, start_time
