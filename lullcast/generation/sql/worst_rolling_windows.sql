-- uses: capacity_factors
with windows as (
    select zone, window_hours,
        date_trunc('month', timezone('UTC', hour_start))::date as month_start,
        hour_start as start_time, avg(capacity_factor) over w as mean_factor
    from capacity_factors, (values (24), (48), (120)) as lengths (window_hours)
    window w as (
        partition by zone, window_hours order by epoch(hour_start) / 3600
        range between current row and window_hours - 1 following
    )
    qualify count(*) over w = window_hours
)
select distinct on (zone, window_hours, month_start) *
from windows
order by round(mean_factor, 9), start_time
