-- uses: same_day_examples
with bins as (
    select zone, floor(round(wind_speed_120m_weighted, 6)) as bin, count(*) as n,
        avg(actual_wind_mw) as mw
    from same_day_examples
    where actual_wind_mw is not null and bin between 0 and 89
    group by all
), stretches as (
    select a.zone, a.bin as first_bin, b.bin as last_bin,
        sum(b.n * b.mw) over w / sum(b.n) over w as pooled
    from bins as a
    join bins as b on b.zone = a.zone and b.bin >= a.bin
    window w as (partition by a.zone, a.bin order by b.bin)
), least_from_start as (
    select bins.*, first_bin, min(pooled) as pooled
    from bins
    join stretches as s on s.zone = bins.zone and bin between first_bin and last_bin
    group by all
)
select zone, bin::int as speed_bin, n as example_count, mw as mean_mw, max(pooled) as fitted_mw
from least_from_start
group by all
