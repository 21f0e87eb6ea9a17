-- uses: capacity_factors
select zone, min(hour_start) as start_time, max(hour_start) + interval 1 hour as end_time,
    count(*) as duration_hours, avg(capacity_factor) as mean_factor,
    min(capacity_factor) as min_factor
from (
    select *,
        epoch(hour_start) / 3600 - row_number() over (partition by zone order by hour_start) as run
    from capacity_factors
    where is_low
)
group by zone, run
