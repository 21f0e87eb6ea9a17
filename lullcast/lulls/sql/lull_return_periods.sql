-- uses: capacity_factors, archive_factors
with hours as (
    select zone, hour_start, capacity_factor from capacity_factors
    union all
    select * from archive_factors anti join capacity_factors using (zone, hour_start)
), low_spells as (
    select zone, count(*) as duration_hours, avg(capacity_factor) as mean_factor
    from (
        select *, epoch(hour_start) / 3600
            - row_number() over (partition by zone order by hour_start) as run
        from hours
        where round(capacity_factor, 9) < 0.1
    )
    group by zone, run
), zones as (
    select zone, both_mw, count(*) / 8766 as years
    from hours
    join zone_capacity using (zone)
    where both_mw > 0
    group by all
), tails as (
    select zone, both_mw, years, kind, threshold,
        count(*) filter (size > threshold) as n,
        sum(greatest(size - threshold, 0)) as excess, ifnull(max(size), 0) as worst
    from zones
    cross join (values ('long', 18), ('deep', 1)) as kinds (kind, threshold)
    left join (
        select zone, 'long' as kind, duration_hours as size from low_spells
        union all
        select zone, 'deep', (0.1 - mean_factor) * duration_hours from low_spells
    ) using (zone, kind)
    group by all
), fitted as (
    select *,
        (excess + 3 * sum(excess) over pool / nullif(sum(n) over pool, 0)) / (n + 3) as scale,
        (n + 3) / (years + 3 * sum(years) over pool / nullif(sum(n) over pool, 0)) as rate
    from tails
    window pool as (partition by kind)
), levels as (
    select *, case when rate * return_years >= 1 then ln(rate * return_years) end as growth,
        threshold + scale * growth as level, scale * sqrt((1 + growth ^ 2) / (n + 3)) as error
    from fitted, (values (10), (50)) as periods (return_years)
)
select
    zone, return_years, l.years as observed_years,
    l.n as long_spells, l.worst::bigint as longest_seen_hours,
    l.level as duration_hours, l.error as duration_error_hours,
    d.n as deep_spells, d.worst * d.both_mw as deepest_seen_mwh,
    d.level * d.both_mw as deficit_mwh, d.error * d.both_mw as deficit_error_mwh
from levels as l
join levels as d using (zone, return_years)
where l.kind = 'long' and d.kind = 'deep'
