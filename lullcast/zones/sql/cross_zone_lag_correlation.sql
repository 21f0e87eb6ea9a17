-- uses: zone_links, capacity_factors
with matches as (
    select zone_a, zone_b, lag_hours::int as lag_hours, a.wind_factor as x, b.wind_factor as y
    from zone_links, range(-12, 13) as lags (lag_hours), capacity_factors as a,
        capacity_factors as b
    where a.zone = zone_a and b.zone = zone_b
        and epoch(b.hour_start) = epoch(a.hour_start) + lag_hours * 3600 and x + y is not null
)
select zone_a, zone_b, lag_hours, count(*) as pairs,
    case when pairs >= 3 and least(max(x) - min(x), max(y) - min(y)) >= 1e-9
        then corr(x, y)
    end as correlation
from matches
group by zone_a, zone_b, lag_hours
