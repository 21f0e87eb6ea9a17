-- uses: power_forecast
select
    zone, valid_time, count(*) as versions,
    first(capacity_factor order by ingest_ts) as first_factor,
    last(capacity_factor order by ingest_ts) as last_factor,
    ifnull(sum(change), 0) as total_change, ifnull(max(change), 0) as max_change,
    count(*) filter (flipped) as flips
from (
    select *, abs(capacity_factor - lag(capacity_factor) over w) as change,
        is_low <> lag(is_low) over w as flipped
    from power_forecast
    where lead_day >= 0
    window w as (partition by zone, valid_time order by ingest_ts)
)
group by all
