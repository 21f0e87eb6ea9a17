-- uses: hourly_actuals
with observed as (
    select zone, technology, hour_start, mw, epoch(hour_start) / 3600 as n
    from (
        unpivot hourly_actuals on mean_wind_mw as wind, mean_solar_mw as solar
        into name technology value mw
    )
), slots as (
    select zone, technology,
        unnest(generate_series(min(hour_start), max(hour_start), interval 1 hour)) as hour_start
    from observed
    group by zone, technology
)
select s.zone, s.technology, s.hour_start,
    case
        when a.n = b.n then a.mw
        when b.n - a.n <= 7
            then a.mw + (b.mw - a.mw) * (epoch(s.hour_start) / 3600 - a.n) / (b.n - a.n)
    end as mw,
    case
        when a.n = b.n then 'observed' when b.n - a.n <= 7 then 'interpolated' else 'missing'
    end as fill_kind
from slots as s
asof join observed as a
    on a.zone = s.zone and a.technology = s.technology and a.hour_start <= s.hour_start
asof join observed as b
    on b.zone = s.zone and b.technology = s.technology and b.hour_start >= s.hour_start
